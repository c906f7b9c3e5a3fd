-- Reference result of check_bounds; appended to warehouse.sql.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE length(trim(customer_id, E' \t\r\n')) > 50) AS violations FROM customers
UNION ALL SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*) FILTER (WHERE length(trim(customer_unique_id, E' \t\r\n')) > 50) AS violations FROM customers
UNION ALL SELECT 'customers' AS table_name, 'customer_city' AS column_name, count(*) FILTER (WHERE length(trim(customer_city, E' \t\r\n')) > 100) AS violations FROM customers
UNION ALL SELECT 'customers' AS table_name, 'customer_state' AS column_name, count(*) FILTER (WHERE length(trim(customer_state, E' \t\r\n')) > 2) AS violations FROM customers
UNION ALL SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) FILTER (WHERE length(trim(customer_zip_code_prefix, E' \t\r\n')) > 10) AS violations FROM customers
UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE length(trim(seller_id, E' \t\r\n')) > 50) AS violations FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) FILTER (WHERE length(trim(seller_city, E' \t\r\n')) > 100) AS violations FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) FILTER (WHERE length(trim(seller_state, E' \t\r\n')) > 2) AS violations FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) FILTER (WHERE length(trim(seller_zip_code_prefix, E' \t\r\n')) > 10) AS violations FROM sellers
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE length(trim(product_id, E' \t\r\n')) > 50) AS violations FROM products
UNION ALL SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE length(trim(product_category_name, E' \t\r\n')) > 100) AS violations FROM products
UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (WHERE length(trim(geolocation_zip_code_prefix, E' \t\r\n')) > 10) AS violations FROM geolocation
UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) FILTER (WHERE length(trim(geolocation_city, E' \t\r\n')) > 100) AS violations FROM geolocation
UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) FILTER (WHERE length(trim(geolocation_state, E' \t\r\n')) > 2) AS violations FROM geolocation
UNION ALL SELECT 'order_items', 'price', count(*) FILTER (WHERE abs(TRY_CAST(trim(price, E' \t\r\n') AS DECIMAL(38,2))) >= 100000000) FROM order_items
UNION ALL SELECT 'order_items', 'freight_value', count(*) FILTER (WHERE abs(TRY_CAST(trim(freight_value, E' \t\r\n') AS DECIMAL(38,2))) >= 100000000) FROM order_items
UNION ALL SELECT 'order_payments', 'payment_value', count(*) FILTER (WHERE abs(TRY_CAST(trim(payment_value, E' \t\r\n') AS DECIMAL(38,2))) >= 100000000) FROM order_payments
