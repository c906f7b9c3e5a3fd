-- Reference result of stage_reviews; appended to warehouse.sql.
SELECT * FROM stg_reviews
