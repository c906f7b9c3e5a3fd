-- Reference result of freight_ratio_by_category; appended to warehouse.sql.
SELECT p.category, count(*) AS items, CAST(CAST(sum(f.price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue,
       CAST(CAST(sum(f.freight_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS freight,
       CASE WHEN coalesce(sum(f.price_c), 0) = 0 THEN NULL
            ELSE CAST(CAST(sign(sum(f.freight_c)) * ((2 * 10000 * abs(sum(f.freight_c)) + sum(f.price_c)) // (2 * sum(f.price_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS freight_pct
FROM fact_c f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category
