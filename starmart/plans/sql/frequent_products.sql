-- Reference result of frequent_products; appended to warehouse.sql.
SELECT product_id, count(*) AS items_estimate FROM stg_items GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items)
