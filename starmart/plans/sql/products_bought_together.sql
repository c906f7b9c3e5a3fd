-- Reference result of products_bought_together; appended to warehouse.sql.
, baskets AS (SELECT DISTINCT f.order_id, p.product_id FROM fact_c f JOIN dim_product p ON p.product_key = f.product_key),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, pairs.orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(pairs.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
