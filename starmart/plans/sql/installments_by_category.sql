-- Reference result of installments_by_category; appended to warehouse.sql.
SELECT p.category, count(*) AS items,
       CASE WHEN count(f.installments) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(f.installments AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(f.installments AS HUGEINT))) + count(f.installments)) // (2 * count(f.installments))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_installments,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE f.installments > 1)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS multi_pct
FROM fact_c f JOIN dim_product p ON p.product_key = f.product_key
WHERE f.installments IS NOT NULL GROUP BY p.category
