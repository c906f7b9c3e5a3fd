-- Reference result of dim_product_load; appended to warehouse.sql.
SELECT CAST(row_number() OVER (ORDER BY nullif(trim(product_id, E' \t\r\n'), '')) AS BIGINT) AS product_key,
       nullif(trim(product_id, E' \t\r\n'), '') AS product_id,
       nullif(trim(product_category_name, E' \t\r\n'), '') AS category,
       CAST(NULL AS VARCHAR) AS category_en,
       CAST(product_name_lenght AS INTEGER) AS name_length, CAST(product_description_lenght AS INTEGER) AS description_length,
       CAST(product_photos_qty AS INTEGER) AS photos, CAST(product_weight_g AS INTEGER) AS weight_g,
       CAST(product_length_cm AS INTEGER) AS length_cm, CAST(product_height_cm AS INTEGER) AS height_cm,
       CAST(product_width_cm AS INTEGER) AS width_cm
FROM products
UNION ALL SELECT -1, 'N/A', 'sem_categoria', 'unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL
