-- Reference result of category_monthly_revenue; appended to warehouse.sql.
SELECT p.category, CAST(f.purchase_date_key // 10000 AS INTEGER) AS year,
       CAST(f.purchase_date_key // 100 % 100 AS INTEGER) AS month,
       count(*) AS items, count(DISTINCT f.order_id) AS orders, CAST(CAST(sum(f.price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue
FROM fact_c f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY 1, 2, 3
