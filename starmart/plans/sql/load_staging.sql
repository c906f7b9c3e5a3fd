-- Reference result of load_staging; appended to warehouse.sql.
SELECT 'stg_orders' AS table_name, count(*) AS rows FROM market_orders
UNION ALL SELECT 'stg_order_items', count(*) FROM order_items
UNION ALL SELECT 'stg_order_payments', count(*) FROM order_payments
UNION ALL SELECT 'stg_order_reviews', count(*) FROM order_reviews
