-- Reference result of orders_per_person; appended to warehouse.sql.
SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS orders, count(*) AS items,
       CAST(CAST(sum(f.price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue
FROM fact_c f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_unique_id
