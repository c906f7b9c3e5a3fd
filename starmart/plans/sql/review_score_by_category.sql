-- Reference result of review_score_by_category; appended to warehouse.sql.
SELECT p.category, count(*) AS items,
       CASE WHEN count(f.review_score) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(f.review_score AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(f.review_score AS HUGEINT))) + count(f.review_score)) // (2 * count(f.review_score))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS avg_review,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE f.review_score IN (1, 2))) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS low_pct
FROM fact_c f JOIN dim_product p ON p.product_key = f.product_key
WHERE f.review_score IS NOT NULL GROUP BY p.category
