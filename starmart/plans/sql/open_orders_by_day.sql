-- Reference result of open_orders_by_day; appended to warehouse.sql.
SELECT day, state, count(*) AS awaited, count(*) FILTER (CAST(estimated_at AS DATE) <= day) AS overdue,
       CAST(((20 * sum(CAST(day - CAST(purchased_at AS DATE) AS HUGEINT)) + count(*)) // (2 * count(*))) * 0.1 AS DECIMAL(10,1)) AS avg_days
FROM (SELECT CAST(unnest(generate_series(CAST(min(purchased_at) AS DATE), CAST(greatest(max(purchased_at), max(delivered_at)) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM o) AS days
JOIN (SELECT o.*, CASE WHEN c.customer_id IS NULL THEN 'NA' ELSE c.state END AS state
      FROM o LEFT JOIN (SELECT * FROM dim_customer WHERE customer_key <> -1) AS c ON c.customer_id = o.customer_id
      WHERE delivered_at IS NOT NULL OR order_status IS NULL OR lower(order_status) NOT IN ('delivered', 'canceled', 'unavailable')) AS placed
  ON CAST(purchased_at AS DATE) <= day AND (delivered_at IS NULL OR CAST(delivered_at AS DATE) > day)
GROUP BY day, state
