-- Reference result of build_warehouse; appended to warehouse.sql.
SELECT 'dim_customer' AS table_name, count(*) + 1 AS rows FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) + 1 FROM dim_product
UNION ALL SELECT 'dim_seller', count(*) + 1 FROM dim_seller
UNION ALL SELECT 'dim_geography', count(*) + 1 FROM dim_geography
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
