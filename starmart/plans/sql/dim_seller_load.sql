-- Reference result of dim_seller_load; appended to warehouse.sql.
SELECT CAST(seller_key AS BIGINT) AS seller_key, seller_id, city, state, zip_prefix FROM dim_seller
UNION ALL SELECT -1, 'N/A', 'N/A', 'NA', '00000'
