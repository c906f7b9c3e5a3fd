-- Reference result of highest_freight_states; appended to warehouse.sql.
SELECT CAST(row_number() OVER (ORDER BY avg_freight DESC, state) AS INTEGER) AS rank,
       state, avg_freight, orders
FROM (SELECT c.state, count(DISTINCT f.order_id) AS orders, count(*) AS items,
       CAST(CAST(sum(f.price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue, CASE WHEN count(f.freight_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(f.freight_c)) * ((2 * abs(sum(f.freight_c)) + count(f.freight_c)) // (2 * count(f.freight_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_freight,
       CASE WHEN count(f.price_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(f.price_c)) * ((2 * abs(sum(f.price_c)) + count(f.price_c)) // (2 * count(f.price_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_price
FROM fact_c f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.state) WHERE avg_freight IS NOT NULL
ORDER BY avg_freight DESC, state LIMIT 4
