-- Reference result of revenue_by_category; appended to warehouse.sql.
SELECT p.category, count(*) AS items, count(DISTINCT f.order_id) AS orders,
       CAST(CAST(sum(f.price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue, CASE WHEN count(f.price_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(f.price_c)) * ((2 * abs(sum(f.price_c)) + count(f.price_c)) // (2 * count(f.price_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_price
FROM fact_c f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category ORDER BY revenue DESC NULLS FIRST
