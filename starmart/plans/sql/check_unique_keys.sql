-- Reference result of check_unique_keys; appended to warehouse.sql.
SELECT table_name, key, occurrences FROM (
  SELECT 'customers' AS table_name, nullif(trim(customer_id, E' \t\r\n'), '') AS key, count(*) AS occurrences FROM customers GROUP BY 2
  UNION ALL SELECT 'sellers', nullif(trim(seller_id, E' \t\r\n'), ''), count(*) FROM sellers GROUP BY 2
  UNION ALL SELECT 'products', nullif(trim(product_id, E' \t\r\n'), ''), count(*) FROM products GROUP BY 2
  UNION ALL SELECT 'market_orders', order_id, count(*) FROM stg_orders GROUP BY 2
  UNION ALL SELECT 'order_items', order_id || '|' || order_item_id, count(*) FROM stg_items GROUP BY 2)
WHERE key IS NOT NULL AND (occurrences > 1 OR key = 'N/A')
