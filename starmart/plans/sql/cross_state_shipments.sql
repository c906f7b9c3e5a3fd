-- Reference result of cross_state_shipments; appended to warehouse.sql.
SELECT s.state AS seller_state, c.state AS customer_state, count(*) AS items,
       CAST(CAST(sum(f.price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue, CASE WHEN count(f.freight_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(f.freight_c)) * ((2 * abs(sum(f.freight_c)) + count(f.freight_c)) // (2 * count(f.freight_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_freight,
       count(f.actual_days) AS delivered_items,
       CASE WHEN (count(f.actual_days)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE f.is_late AND f.actual_days IS NOT NULL)) + (count(f.actual_days))) // (2 * (count(f.actual_days))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct
FROM fact_c f JOIN dim_seller s ON s.seller_key = f.seller_key JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY 1, 2
