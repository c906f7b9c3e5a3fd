-- Reference result of dim_customer_load; appended to warehouse.sql.
SELECT CAST(customer_key AS BIGINT) AS customer_key, customer_id, customer_unique_id, city, state, zip_prefix FROM dim_customer
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', 'NA', '00000'
