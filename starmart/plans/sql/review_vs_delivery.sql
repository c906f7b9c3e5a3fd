-- Reference result of review_vs_delivery; appended to warehouse.sql.
SELECT review_score, count(*) AS items,
       CASE WHEN count(actual_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(actual_days AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(actual_days AS HUGEINT))) + count(actual_days)) // (2 * count(actual_days))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_actual_days,
       CASE WHEN count(promised_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(promised_days AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(promised_days AS HUGEINT))) + count(promised_days)) // (2 * count(promised_days))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_promised_days,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE is_late)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct
FROM fact_c WHERE review_score IS NOT NULL AND actual_days IS NOT NULL
GROUP BY review_score ORDER BY review_score
