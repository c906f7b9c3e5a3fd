-- Reference result of repeat_purchase_interval; appended to warehouse.sql.
SELECT state, count(*) AS intervals,
       CAST(CAST((2 * 10 * sum(days) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) AS avg_days,
       CAST(median(days) AS DECIMAL(10,1)) AS median_days
FROM (SELECT c.state, date_diff('day', CAST(lag(o.purchased_at) OVER w AS DATE), CAST(o.purchased_at AS DATE)) AS days
      FROM o JOIN dim_customer c ON c.customer_id = o.customer_id
      WHERE c.customer_unique_id IS NOT NULL AND o.order_id IN (SELECT order_id FROM i)
      WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.purchased_at, o.order_id))
WHERE days IS NOT NULL GROUP BY state
