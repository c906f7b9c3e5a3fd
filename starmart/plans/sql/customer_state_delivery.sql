-- Reference result of customer_state_delivery; appended to warehouse.sql.
SELECT c.state, count(*) AS items, count(*) FILTER (WHERE is_late) AS late_items,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE is_late)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct,
       CASE WHEN count(f.actual_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(f.actual_days AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(f.actual_days AS HUGEINT))) + count(f.actual_days)) // (2 * count(f.actual_days))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_actual_days,
       CASE WHEN count(f.promised_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(f.promised_days AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(f.promised_days AS HUGEINT))) + count(f.promised_days)) // (2 * count(f.promised_days))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_promised_days
FROM fact_c f JOIN dim_customer c ON c.customer_key = f.customer_key
WHERE f.actual_days IS NOT NULL GROUP BY c.state
