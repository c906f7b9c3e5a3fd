-- Reference result of cancellation_rate_by_category; appended to warehouse.sql.
SELECT p.category, count(*) AS items, count(*) FILTER (WHERE f.status_key = 3) AS canceled_items,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE f.status_key = 3)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS canceled_pct
FROM fact_c f JOIN dim_product p ON p.product_key = f.product_key GROUP BY p.category
