-- Reference result of check_foreign_keys; appended to warehouse.sql.
SELECT 'items_to_orders' AS relation, count(*) AS orphans FROM (SELECT order_id AS ref FROM stg_items) c WHERE c.ref IS NOT NULL AND c.ref NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'items_to_products' AS relation, count(*) AS orphans FROM (SELECT product_id AS ref FROM stg_items) c WHERE c.ref IS NOT NULL AND c.ref NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'items_to_sellers' AS relation, count(*) AS orphans FROM (SELECT seller_id AS ref FROM stg_items) c WHERE c.ref IS NOT NULL AND c.ref NOT IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'orders_to_customers' AS relation, count(*) AS orphans FROM (SELECT customer_id AS ref FROM stg_orders) c WHERE c.ref IS NOT NULL AND c.ref NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'payments_to_orders' AS relation, count(*) AS orphans FROM (SELECT order_id AS ref FROM stg_payments) c WHERE c.ref IS NOT NULL AND c.ref NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'reviews_to_orders' AS relation, count(*) AS orphans FROM (SELECT order_id AS ref FROM stg_reviews) c WHERE c.ref IS NOT NULL AND c.ref NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'customers_to_geolocation' AS relation, count(*) AS orphans FROM (SELECT lpad(zip_prefix, 5, '0') AS ref FROM dim_customer) c WHERE c.ref IS NOT NULL AND c.ref NOT IN (SELECT zip_prefix FROM geo_points WHERE zip_prefix IS NOT NULL)
UNION ALL SELECT 'sellers_to_geolocation' AS relation, count(*) AS orphans FROM (SELECT lpad(zip_prefix, 5, '0') AS ref FROM dim_seller) c WHERE c.ref IS NOT NULL AND c.ref NOT IN (SELECT zip_prefix FROM geo_points WHERE zip_prefix IS NOT NULL)
