-- Reference result of delivery_distance_bands; appended to warehouse.sql.
SELECT band, count(*) AS items,
       CASE WHEN count(actual_days) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(actual_days AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(actual_days AS HUGEINT))) + count(actual_days)) // (2 * count(actual_days))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_actual_days,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE is_late)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct
FROM (SELECT f.actual_days, f.is_late,
             2 * 6371.0 * asin(sqrt(pow(sin((radians(CAST(gc.latitude AS DOUBLE)) - radians(CAST(gs.latitude AS DOUBLE))) / 2), 2)
               + cos(radians(CAST(gs.latitude AS DOUBLE))) * cos(radians(CAST(gc.latitude AS DOUBLE)))
                 * pow(sin((radians(CAST(gc.longitude AS DOUBLE)) - radians(CAST(gs.longitude AS DOUBLE))) / 2), 2))) AS km
      FROM fact_c f
      JOIN dim_geography gc ON gc.geo_key = f.customer_geo_key
      JOIN dim_geography gs ON gs.geo_key = f.seller_geo_key
      WHERE f.actual_days IS NOT NULL) d,
     LATERAL (SELECT CASE WHEN km >= 2000 THEN '2000+' WHEN km >= 1000 THEN '1000-2000' WHEN km >= 500 THEN '500-1000'
                          WHEN km >= 100 THEN '100-500' ELSE '0-100' END AS band)
GROUP BY band
