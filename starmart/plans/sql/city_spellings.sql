-- Reference result of city_spellings; appended to warehouse.sql.
SELECT state, spelling, first(spelling) OVER (PARTITION BY state, plain ORDER BY n DESC, spelling) AS city, n AS rows
FROM (SELECT state, city AS spelling, regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g') AS plain, count(*) AS n
      FROM (SELECT state, city FROM dim_customer UNION ALL SELECT state, city FROM dim_seller UNION ALL SELECT state, city FROM geo_points)
      WHERE city IS NOT NULL GROUP BY ALL)
