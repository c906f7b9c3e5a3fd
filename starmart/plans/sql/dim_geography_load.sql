-- Reference result of dim_geography_load; appended to warehouse.sql.
SELECT CAST(geo_key AS BIGINT) AS geo_key, zip_prefix, city, state,
       CAST(latitude AS DECIMAL(15,10)) AS latitude, CAST(longitude AS DECIMAL(15,10)) AS longitude FROM dim_geography
UNION ALL SELECT -1, '00000', 'N/A', 'NA', NULL, NULL
