-- Fact with integer-cent columns, appended to the warehouse WITH list.
fact_c AS (
  SELECT f.*, CAST(round(f.price * 100) AS BIGINT) AS price_c, CAST(round(f.freight * 100) AS BIGINT) AS freight_c,
         CAST(round(f.allocated_payment * 100) AS BIGINT) AS alloc_c
  FROM fact_sales f)
