-- Reference result of stage_order_items; appended to warehouse.sql.
SELECT * FROM stg_items
