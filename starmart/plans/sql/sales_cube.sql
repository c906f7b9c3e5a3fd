-- Reference result of sales_cube; appended to warehouse.sql.
SELECT grouping(month_start) = 0 AS by_month, grouping(state) = 0 AS by_state, grouping(category) = 0 AS by_category,
       month_start, state, category, count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(CAST(sum(price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue,
       CAST(CAST(sum(freight_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS freight
FROM (SELECT f.order_id, f.price_c, f.freight_c,
             make_date(CAST(purchase_date_key // 10000 AS INTEGER), CAST(purchase_date_key // 100 % 100 AS INTEGER), 1) AS month_start,
             CASE WHEN f.customer_key = -1 THEN 'NA' ELSE c.state END AS state,
             CASE WHEN f.product_key = -1 THEN 'sem_categoria' ELSE p.category END AS category
      FROM fact_c f LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
                    LEFT JOIN dim_product p ON p.product_key = f.product_key)
GROUP BY CUBE (month_start, state, category) HAVING count(*) > 0
