-- Reference result of reconcile_payments; appended to warehouse.sql.
SELECT f.order_id, count(*) AS items, CAST(CAST(max(pd.paid_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS paid,
       CAST(CAST(sum(f.alloc_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS allocated,
       CAST(CAST(CAST(sum(f.alloc_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) - CAST(CAST(max(pd.paid_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS DECIMAL(21,2)) AS difference
FROM fact_c f JOIN (SELECT order_id, sum(value_c) AS paid_c FROM p WHERE value_c IS NOT NULL GROUP BY order_id) pd
  ON pd.order_id = f.order_id
GROUP BY f.order_id
