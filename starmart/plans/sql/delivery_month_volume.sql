-- Reference result of delivery_month_volume; appended to warehouse.sql.
SELECT CAST(delivery_date_key // 10000 AS INTEGER) AS year,
       CAST(delivery_date_key // 100 % 100 AS INTEGER) AS month,
       count(*) AS items, count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE is_late) AS late_items,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE is_late)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct
FROM fact_c WHERE delivery_date_key <> -1 GROUP BY 1, 2
