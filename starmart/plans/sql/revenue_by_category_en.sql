-- Reference result of revenue_by_category_en; appended to warehouse.sql.
SELECT coalesce(t.category_en, 'unknown') AS category_en, count(*) AS items,
       count(DISTINCT f.order_id) AS orders, CAST(CAST(sum(f.price_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue
FROM fact_c f JOIN dim_product p ON p.product_key = f.product_key
LEFT JOIN (SELECT nullif(trim(product_category_name, E' \t\r\n'), '') AS name,
                  nullif(trim(product_category_name_english, E' \t\r\n'), '') AS category_en
           FROM category_translation) t ON t.name = p.category
GROUP BY 1
