-- Reference definitions of the cleaned sources, dimensions and sales fact, in
-- DuckDB SQL over the raw tables. Each reference query appends one SELECT to
-- this WITH list. Money is handled as integer cents so every rounding is an
-- exact half-away-from-zero integer division.
WITH
stg_orders AS (
  SELECT nullif(trim(order_id, E' \t\r\n'), '') AS order_id,
         nullif(trim(customer_id, E' \t\r\n'), '') AS customer_id,
         nullif(trim(order_status, E' \t\r\n'), '') AS order_status,
         nullif(trim(order_purchase_timestamp, E' \t\r\n'), '') AS order_purchase_timestamp,
         nullif(trim(order_approved_at, E' \t\r\n'), '') AS order_approved_at,
         nullif(trim(order_delivered_carrier_date, E' \t\r\n'), '') AS order_delivered_carrier_date,
         nullif(trim(order_delivered_customer_date, E' \t\r\n'), '') AS order_delivered_customer_date,
         nullif(trim(order_estimated_delivery_date, E' \t\r\n'), '') AS order_estimated_delivery_date
  FROM market_orders),
stg_items AS (
  SELECT nullif(trim(order_id, E' \t\r\n'), '') AS order_id,
         nullif(trim(order_item_id, E' \t\r\n'), '') AS order_item_id,
         nullif(trim(product_id, E' \t\r\n'), '') AS product_id,
         nullif(trim(seller_id, E' \t\r\n'), '') AS seller_id,
         nullif(trim(shipping_limit_date, E' \t\r\n'), '') AS shipping_limit_date,
         nullif(trim(price, E' \t\r\n'), '') AS price,
         nullif(trim(freight_value, E' \t\r\n'), '') AS freight_value
  FROM order_items),
stg_payments AS (
  SELECT nullif(trim(order_id, E' \t\r\n'), '') AS order_id,
         nullif(trim(payment_sequential, E' \t\r\n'), '') AS payment_sequential,
         nullif(trim(payment_type, E' \t\r\n'), '') AS payment_type,
         nullif(trim(payment_installments, E' \t\r\n'), '') AS payment_installments,
         nullif(trim(payment_value, E' \t\r\n'), '') AS payment_value
  FROM order_payments),
stg_reviews AS (
  SELECT nullif(trim(review_id, E' \t\r\n'), '') AS review_id,
         nullif(trim(order_id, E' \t\r\n'), '') AS order_id,
         nullif(trim(review_score, E' \t\r\n'), '') AS review_score,
         nullif(trim(review_comment_title, E' \t\r\n'), '') AS review_comment_title,
         nullif(trim(review_comment_message, E' \t\r\n'), '') AS review_comment_message,
         nullif(trim(review_creation_date, E' \t\r\n'), '') AS review_creation_date,
         nullif(trim(review_answer_timestamp, E' \t\r\n'), '') AS review_answer_timestamp
  FROM order_reviews),
o AS (
  SELECT order_id, customer_id, order_status,
         strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchased_at,
         strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS approved_at,
         strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS carrier_at,
         strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered_at,
         strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS estimated_at
  FROM stg_orders),
i AS (
  SELECT order_id, CAST(order_item_id AS INTEGER) AS item_no, product_id, seller_id,
         strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_at,
         CAST(round(CAST(price AS DECIMAL(18,2)) * 100) AS BIGINT) AS price_c,
         CAST(round(CAST(freight_value AS DECIMAL(18,2)) * 100) AS BIGINT) AS freight_c
  FROM stg_items),
p AS (
  SELECT order_id, CAST(payment_sequential AS INTEGER) AS seq, payment_type,
         CAST(payment_installments AS INTEGER) AS installments,
         CAST(round(CAST(payment_value AS DECIMAL(18,2)) * 100) AS BIGINT) AS value_c
  FROM stg_payments),
r AS (
  SELECT order_id, CAST(review_score AS INTEGER) AS review_score FROM stg_reviews),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *
  FROM (SELECT nullif(trim(customer_id, E' \t\r\n'), '') AS customer_id,
               nullif(trim(customer_unique_id, E' \t\r\n'), '') AS customer_unique_id,
               nullif(trim(customer_city, E' \t\r\n'), '') AS city,
               nullif(trim(customer_state, E' \t\r\n'), '') AS state,
               nullif(trim(customer_zip_code_prefix, E' \t\r\n'), '') AS zip_prefix
        FROM customers)),
dim_seller AS (
  SELECT row_number() OVER (ORDER BY seller_id) AS seller_key, *
  FROM (SELECT nullif(trim(seller_id, E' \t\r\n'), '') AS seller_id,
               nullif(trim(seller_city, E' \t\r\n'), '') AS city,
               nullif(trim(seller_state, E' \t\r\n'), '') AS state,
               nullif(trim(seller_zip_code_prefix, E' \t\r\n'), '') AS zip_prefix
        FROM sellers)),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_key, *
  FROM (SELECT nullif(trim(product_id, E' \t\r\n'), '') AS product_id,
               nullif(trim(product_category_name, E' \t\r\n'), '') AS category
        FROM products)),
geo_points AS (
  SELECT row_number() OVER () AS pos,
         nullif(trim(geolocation_zip_code_prefix, E' \t\r\n'), '') AS zip_prefix,
         geolocation_lat AS lat, geolocation_lng AS lng,
         nullif(trim(geolocation_city, E' \t\r\n'), '') AS city,
         nullif(trim(geolocation_state, E' \t\r\n'), '') AS state
  FROM geolocation),
geo_sums AS (
  SELECT zip_prefix,
         first(city ORDER BY pos) FILTER (WHERE city IS NOT NULL) AS city,
         first(state ORDER BY pos) FILTER (WHERE state IS NOT NULL) AS state,
         sum(CAST(round(CAST(lat AS DECIMAL(24,16)) * 10000000000000000) AS HUGEINT)) AS lat_u,
         sum(CAST(round(CAST(lng AS DECIMAL(24,16)) * 10000000000000000) AS HUGEINT)) AS lng_u,
         count(*) AS n
  FROM geo_points WHERE zip_prefix IS NOT NULL GROUP BY zip_prefix),
dim_geography AS (
  SELECT row_number() OVER (ORDER BY zip_prefix) AS geo_key, zip_prefix, city, state,
         CAST(sign(lat_u) * ((2 * abs(lat_u) + 1000000 * n) // (2000000 * n)) AS DECIMAL(38,0))
           * CAST(0.0000000001 AS DECIMAL(11,10)) AS latitude,
         CAST(sign(lng_u) * ((2 * abs(lng_u) + 1000000 * n) // (2000000 * n)) AS DECIMAL(38,0))
           * CAST(0.0000000001 AS DECIMAL(11,10)) AS longitude
  FROM geo_sums),
price_tot AS (SELECT order_id, sum(price_c) AS price_total_c FROM i GROUP BY order_id),
pay AS (
  SELECT order_id, sum(value_c) AS pay_total_c, max(installments) AS installments,
         first(payment_type ORDER BY value_c DESC NULLS LAST, seq) AS payment_type
  FROM p GROUP BY order_id),
rev AS (SELECT order_id, max(review_score) AS review_score FROM r GROUP BY order_id),
lines AS (
  SELECT i.order_id, i.item_no, o.purchased_at, o.delivered_at, o.estimated_at,
         coalesce(dc.customer_key, -1) AS customer_key,
         coalesce(dp.product_key, -1) AS product_key,
         coalesce(ds.seller_key, -1) AS seller_key,
         CASE o.order_status WHEN 'delivered' THEN 1 WHEN 'shipped' THEN 2 WHEN 'canceled' THEN 3
              WHEN 'unavailable' THEN 4 WHEN 'invoiced' THEN 5 WHEN 'processing' THEN 6
              WHEN 'created' THEN 7 WHEN 'approved' THEN 8 ELSE -1 END AS status_key,
         CASE pay.payment_type WHEN 'credit_card' THEN 1 WHEN 'boleto' THEN 2 WHEN 'voucher' THEN 3
              WHEN 'debit_card' THEN 4 WHEN 'not_defined' THEN 5 ELSE -1 END AS payment_key,
         coalesce(gc.geo_key, -1) AS customer_geo_key,
         coalesce(gs.geo_key, -1) AS seller_geo_key,
         i.price_c, i.freight_c, pt.price_total_c, pay.pay_total_c, pay.installments, rev.review_score
  FROM i
  JOIN o ON o.order_id = i.order_id
  LEFT JOIN dim_customer dc ON dc.customer_id = o.customer_id
  LEFT JOIN dim_product dp ON dp.product_id = i.product_id
  LEFT JOIN dim_seller ds ON ds.seller_id = i.seller_id
  LEFT JOIN dim_geography gc ON gc.zip_prefix = lpad(dc.zip_prefix, 5, '0')
  LEFT JOIN dim_geography gs ON gs.zip_prefix = lpad(ds.zip_prefix, 5, '0')
  LEFT JOIN price_tot pt ON pt.order_id = i.order_id
  LEFT JOIN pay ON pay.order_id = i.order_id
  LEFT JOIN rev ON rev.order_id = i.order_id),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id, item_no) AS BIGINT) AS sale_key,
         order_id, item_no,
         CAST(strftime(purchased_at, '%Y%m%d') AS INTEGER) AS purchase_date_key,
         coalesce(CAST(strftime(delivered_at, '%Y%m%d') AS INTEGER), -1) AS delivery_date_key,
         CAST(customer_key AS BIGINT) AS customer_key, CAST(product_key AS BIGINT) AS product_key,
         CAST(seller_key AS BIGINT) AS seller_key, CAST(status_key AS BIGINT) AS status_key,
         CAST(payment_key AS BIGINT) AS payment_key, CAST(customer_geo_key AS BIGINT) AS customer_geo_key,
         CAST(seller_geo_key AS BIGINT) AS seller_geo_key,
         CAST(CAST(price_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS price,
         CAST(CAST(freight_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS freight,
         CAST(CAST(CASE WHEN price_total_c IS NULL OR price_total_c = 0 THEN pay_total_c
                        ELSE sign(pay_total_c * price_c)
                             * ((2 * abs(CAST(pay_total_c AS HUGEINT) * price_c) + price_total_c) // (2 * price_total_c))
                   END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS allocated_payment,
         CAST(installments AS INTEGER) AS installments,
         CAST(review_score AS INTEGER) AS review_score,
         CAST(date_diff('day', CAST(purchased_at AS DATE), CAST(estimated_at AS DATE)) AS INTEGER) AS promised_days,
         CAST(date_diff('day', CAST(purchased_at AS DATE), CAST(delivered_at AS DATE)) AS INTEGER) AS actual_days,
         coalesce(delivered_at > estimated_at, false) AS is_late
  FROM lines)
