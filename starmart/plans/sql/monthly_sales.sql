-- Reference result of monthly_sales; appended to warehouse.sql.
SELECT CAST(purchase_date_key // 10000 AS INTEGER) AS year,
       CAST(purchase_date_key // 100 % 100 AS INTEGER) AS month,
       ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][purchase_date_key // 100 % 100] AS month_name,
       make_date(CAST(purchase_date_key // 10000 AS INTEGER), CAST(purchase_date_key // 100 % 100 AS INTEGER), 1) AS month_start,
       count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(CAST(sum(price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue, CASE WHEN count(price_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(price_c)) * ((2 * abs(sum(price_c)) + count(price_c)) // (2 * count(price_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_price
FROM fact_c GROUP BY 1, 2, 3, 4 ORDER BY 1, 2
