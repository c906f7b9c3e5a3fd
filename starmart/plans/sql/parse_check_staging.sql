-- Reference result of parse_check_staging; appended to warehouse.sql.
SELECT 'market_orders' AS table_name, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS value, count(*) AS rows FROM stg_orders
WHERE order_purchase_timestamp IS NOT NULL AND NOT (regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY order_purchase_timestamp
UNION ALL
SELECT 'market_orders' AS table_name, 'order_approved_at' AS column_name, order_approved_at AS value, count(*) AS rows FROM stg_orders
WHERE order_approved_at IS NOT NULL AND NOT (regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY order_approved_at
UNION ALL
SELECT 'market_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, order_delivered_carrier_date AS value, count(*) AS rows FROM stg_orders
WHERE order_delivered_carrier_date IS NOT NULL AND NOT (regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY order_delivered_carrier_date
UNION ALL
SELECT 'market_orders' AS table_name, 'order_delivered_customer_date' AS column_name, order_delivered_customer_date AS value, count(*) AS rows FROM stg_orders
WHERE order_delivered_customer_date IS NOT NULL AND NOT (regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY order_delivered_customer_date
UNION ALL
SELECT 'market_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, order_estimated_delivery_date AS value, count(*) AS rows FROM stg_orders
WHERE order_estimated_delivery_date IS NOT NULL AND NOT (regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY order_estimated_delivery_date
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, order_item_id AS value, count(*) AS rows FROM stg_items
WHERE order_item_id IS NOT NULL AND NOT (regexp_full_match(order_item_id, '[+-]?\d+') AND TRY_CAST(order_item_id AS INTEGER) IS NOT NULL) GROUP BY order_item_id
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, shipping_limit_date AS value, count(*) AS rows FROM stg_items
WHERE shipping_limit_date IS NOT NULL AND NOT (regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY shipping_limit_date
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, price AS value, count(*) AS rows FROM stg_items
WHERE price IS NOT NULL AND NOT (regexp_full_match(price, '[+-]?\d+(\.\d{1,2})?') AND TRY_CAST(price AS DECIMAL(10,2)) IS NOT NULL) GROUP BY price
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, freight_value AS value, count(*) AS rows FROM stg_items
WHERE freight_value IS NOT NULL AND NOT (regexp_full_match(freight_value, '[+-]?\d+(\.\d{1,2})?') AND TRY_CAST(freight_value AS DECIMAL(10,2)) IS NOT NULL) GROUP BY freight_value
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, payment_sequential AS value, count(*) AS rows FROM stg_payments
WHERE payment_sequential IS NOT NULL AND NOT (regexp_full_match(payment_sequential, '[+-]?\d+') AND TRY_CAST(payment_sequential AS INTEGER) IS NOT NULL) GROUP BY payment_sequential
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, payment_installments AS value, count(*) AS rows FROM stg_payments
WHERE payment_installments IS NOT NULL AND NOT (regexp_full_match(payment_installments, '[+-]?\d+') AND TRY_CAST(payment_installments AS INTEGER) IS NOT NULL) GROUP BY payment_installments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, payment_value AS value, count(*) AS rows FROM stg_payments
WHERE payment_value IS NOT NULL AND NOT (regexp_full_match(payment_value, '[+-]?\d+(\.\d{1,2})?') AND TRY_CAST(payment_value AS DECIMAL(10,2)) IS NOT NULL) GROUP BY payment_value
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, review_score AS value, count(*) AS rows FROM stg_reviews
WHERE review_score IS NOT NULL AND NOT (regexp_full_match(review_score, '[+-]?\d+') AND TRY_CAST(review_score AS INTEGER) IS NOT NULL) GROUP BY review_score
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, review_creation_date AS value, count(*) AS rows FROM stg_reviews
WHERE review_creation_date IS NOT NULL AND NOT (regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY review_creation_date
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, review_answer_timestamp AS value, count(*) AS rows FROM stg_reviews
WHERE review_answer_timestamp IS NOT NULL AND NOT (regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY review_answer_timestamp
