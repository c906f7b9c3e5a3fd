-- Reference result of split_payments_exactly; appended to warehouse.sql.
, weights AS (
  SELECT order_id, item_no, CAST(CASE WHEN sum(coalesce(price_c, 0)) OVER w = 0 THEN 1 ELSE coalesce(price_c, 0) END AS HUGEINT) AS weight
  FROM fact_c WINDOW w AS (PARTITION BY order_id)),
reached AS (
  SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY item_no) AS upto, sum(weight) OVER (PARTITION BY order_id) AS total FROM weights)
SELECT order_id, seq AS payment_sequential, item_no, payment_type,
       CAST(CAST(value_c * upto // total - value_c * (upto - weight) // total AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS amount
FROM reached JOIN p USING (order_id) WHERE value_c IS NOT NULL
