-- Reference result of stage_payments; appended to warehouse.sql.
SELECT * FROM stg_payments
