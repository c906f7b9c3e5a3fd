-- Reference result of publish_marts: the row count of each published view; appended to warehouse.sql.
SELECT 'revenue_by_category' AS view_name, count(*) AS rows FROM (
SELECT p.category, count(*) AS items, count(DISTINCT f.order_id) AS orders,
       CAST(CAST(sum(f.price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue, CASE WHEN count(f.price_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(f.price_c)) * ((2 * abs(sum(f.price_c)) + count(f.price_c)) // (2 * count(f.price_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_price
FROM fact_c f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.category ORDER BY revenue DESC NULLS FIRST
)
UNION ALL
SELECT 'orders_by_state' AS view_name, count(*) AS rows FROM (
SELECT c.state, count(DISTINCT f.order_id) AS orders, count(*) AS items,
       CAST(CAST(sum(f.price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue, CASE WHEN count(f.freight_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(f.freight_c)) * ((2 * abs(sum(f.freight_c)) + count(f.freight_c)) // (2 * count(f.freight_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_freight,
       CASE WHEN count(f.price_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(f.price_c)) * ((2 * abs(sum(f.price_c)) + count(f.price_c)) // (2 * count(f.price_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_price
FROM fact_c f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.state ORDER BY orders DESC
)
UNION ALL
SELECT 'monthly_sales' AS view_name, count(*) AS rows FROM (
SELECT CAST(purchase_date_key // 10000 AS INTEGER) AS year,
       CAST(purchase_date_key // 100 % 100 AS INTEGER) AS month,
       ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'][purchase_date_key // 100 % 100] AS month_name,
       make_date(CAST(purchase_date_key // 10000 AS INTEGER), CAST(purchase_date_key // 100 % 100 AS INTEGER), 1) AS month_start,
       count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(CAST(sum(price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue, CASE WHEN count(price_c) = 0 THEN NULL ELSE CAST(CAST(sign(sum(price_c)) * ((2 * abs(sum(price_c)) + count(price_c)) // (2 * count(price_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_price
FROM fact_c GROUP BY 1, 2, 3, 4 ORDER BY 1, 2
)
UNION ALL
SELECT 'seller_delivery' AS view_name, count(*) AS rows FROM (
SELECT s.state, s.seller_id, count(*) AS items, count(*) FILTER (WHERE is_late) AS late_items,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE is_late)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct,
       CASE WHEN count(f.actual_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(f.actual_days AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(f.actual_days AS HUGEINT))) + count(f.actual_days)) // (2 * count(f.actual_days))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_actual_days,
       CASE WHEN count(f.promised_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(f.promised_days AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(f.promised_days AS HUGEINT))) + count(f.promised_days)) // (2 * count(f.promised_days))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_promised_days
FROM fact_c f JOIN dim_seller s ON s.seller_key = f.seller_key
WHERE f.actual_days IS NOT NULL GROUP BY s.state, s.seller_id
)
UNION ALL
SELECT 'review_vs_delivery' AS view_name, count(*) AS rows FROM (
SELECT review_score, count(*) AS items,
       CASE WHEN count(actual_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(actual_days AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(actual_days AS HUGEINT))) + count(actual_days)) // (2 * count(actual_days))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_actual_days,
       CASE WHEN count(promised_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(promised_days AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(promised_days AS HUGEINT))) + count(promised_days)) // (2 * count(promised_days))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_promised_days,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE is_late)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct
FROM fact_c WHERE review_score IS NOT NULL AND actual_days IS NOT NULL
GROUP BY review_score ORDER BY review_score
)
