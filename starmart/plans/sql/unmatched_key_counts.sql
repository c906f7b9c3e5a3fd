-- Reference result of unmatched_key_counts; appended to warehouse.sql.
SELECT key_name, unmatched FROM (
  SELECT 1 AS o, 'delivery_date_key' AS key_name, count(*) FILTER (WHERE delivery_date_key = -1) AS unmatched FROM fact_c
  UNION ALL SELECT 2, 'customer_key', count(*) FILTER (WHERE customer_key = -1) FROM fact_c
  UNION ALL SELECT 3, 'product_key', count(*) FILTER (WHERE product_key = -1) FROM fact_c
  UNION ALL SELECT 4, 'seller_key', count(*) FILTER (WHERE seller_key = -1) FROM fact_c
  UNION ALL SELECT 5, 'status_key', count(*) FILTER (WHERE status_key = -1) FROM fact_c
  UNION ALL SELECT 6, 'payment_key', count(*) FILTER (WHERE payment_key = -1) FROM fact_c
  UNION ALL SELECT 7, 'customer_geo_key', count(*) FILTER (WHERE customer_geo_key = -1) FROM fact_c
  UNION ALL SELECT 8, 'seller_geo_key', count(*) FILTER (WHERE seller_geo_key = -1) FROM fact_c) ORDER BY o
