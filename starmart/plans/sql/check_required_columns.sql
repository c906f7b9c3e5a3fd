-- Reference result of check_required_columns; appended to warehouse.sql.
SELECT 'market_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE nullif(trim(order_id, E' \t\r\n'), '') IS NULL) AS missing FROM market_orders
UNION ALL SELECT 'market_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE nullif(trim(customer_id, E' \t\r\n'), '') IS NULL) AS missing FROM market_orders
UNION ALL SELECT 'market_orders' AS table_name, 'order_status' AS column_name, count(*) FILTER (WHERE nullif(trim(order_status, E' \t\r\n'), '') IS NULL) AS missing FROM market_orders
UNION ALL SELECT 'market_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE nullif(trim(order_purchase_timestamp, E' \t\r\n'), '') IS NULL) AS missing FROM market_orders
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE nullif(trim(order_id, E' \t\r\n'), '') IS NULL) AS missing FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE nullif(trim(order_item_id, E' \t\r\n'), '') IS NULL) AS missing FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE nullif(trim(product_id, E' \t\r\n'), '') IS NULL) AS missing FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE nullif(trim(seller_id, E' \t\r\n'), '') IS NULL) AS missing FROM order_items
UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE nullif(trim(customer_id, E' \t\r\n'), '') IS NULL) AS missing FROM customers
UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE nullif(trim(seller_id, E' \t\r\n'), '') IS NULL) AS missing FROM sellers
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE nullif(trim(product_id, E' \t\r\n'), '') IS NULL) AS missing FROM products
UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (WHERE nullif(trim(geolocation_zip_code_prefix, E' \t\r\n'), '') IS NULL) AS missing FROM geolocation
