-- Reference result of build_sales_fact; appended to warehouse.sql.
SELECT * FROM fact_sales
