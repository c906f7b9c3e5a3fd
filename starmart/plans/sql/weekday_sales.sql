-- Reference result of weekday_sales; appended to warehouse.sql.
SELECT CAST(dayofweek(strptime(CAST(purchase_date_key AS VARCHAR), '%Y%m%d')) AS INTEGER) AS weekday,
       ['Domingo','Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sábado'][dayofweek(strptime(CAST(purchase_date_key AS VARCHAR), '%Y%m%d')) + 1] AS weekday_name,
       count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(CAST(sum(price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue, CASE WHEN count(price_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(price_c)) * ((2 * abs(sum(price_c)) + count(price_c)) // (2 * count(price_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_price
FROM fact_c GROUP BY 1, 2
