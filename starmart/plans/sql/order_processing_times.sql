-- Reference result of order_processing_times; appended to warehouse.sql.
SELECT CAST(year(purchased_at) AS INTEGER) AS year, CAST(month(purchased_at) AS INTEGER) AS month,
       count(*) AS orders, count(approved_at) AS approved,
       CASE WHEN count(CAST(epoch(approved_at) - epoch(purchased_at) AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(epoch(approved_at) - epoch(purchased_at) AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(epoch(approved_at) - epoch(purchased_at) AS HUGEINT))) + 3600 * count(CAST(epoch(approved_at) - epoch(purchased_at) AS HUGEINT))) // (2 * 3600 * count(CAST(epoch(approved_at) - epoch(purchased_at) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_approval_hours,
       CASE WHEN count(CAST(epoch(carrier_at) - epoch(approved_at) AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(epoch(carrier_at) - epoch(approved_at) AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(epoch(carrier_at) - epoch(approved_at) AS HUGEINT))) + 86400 * count(CAST(epoch(carrier_at) - epoch(approved_at) AS HUGEINT))) // (2 * 86400 * count(CAST(epoch(carrier_at) - epoch(approved_at) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_handover_days
FROM o GROUP BY 1, 2
