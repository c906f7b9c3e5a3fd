-- Reference result of stage_orders; appended to warehouse.sql.
SELECT * FROM stg_orders
