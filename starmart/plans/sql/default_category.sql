-- Reference result of default_category; appended to warehouse.sql.
SELECT product_id, coalesce(category, 'sem_categoria') AS category, coalesce(category_en, 'unknown') AS category_en
FROM (SELECT nullif(trim(p.product_id, E' \t\r\n'), '') AS product_id, p.category, t.category_en
FROM (SELECT product_id, nullif(trim(product_category_name, E' \t\r\n'), '') AS category FROM products) p
LEFT JOIN (SELECT nullif(trim(product_category_name, E' \t\r\n'), '') AS name,
                  nullif(trim(product_category_name_english, E' \t\r\n'), '') AS category_en
           FROM category_translation) t ON t.name = p.category)
