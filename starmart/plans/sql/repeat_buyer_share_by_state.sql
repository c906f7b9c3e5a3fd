-- Reference result of repeat_buyer_share_by_state; appended to warehouse.sql.
SELECT state, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE n >= 2)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS repeat_pct
FROM (SELECT c.state, c.customer_unique_id, count(DISTINCT f.order_id) AS n
      FROM fact_c f JOIN dim_customer c ON c.customer_key = f.customer_key GROUP BY 1, 2)
GROUP BY state
