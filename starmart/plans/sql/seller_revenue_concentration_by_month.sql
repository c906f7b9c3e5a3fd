-- Reference result of seller_revenue_concentration_by_month; appended to warehouse.sql.
SELECT year, month, count(*) AS sellers, CAST(CAST(sum(rev_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue,
       CAST(CAST(sum(rev_c) FILTER (WHERE place <= 10) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS top_revenue,
       CASE WHEN sum(rev_c) = 0 THEN NULL
            ELSE CAST(CAST((2 * 10000 * sum(rev_c) FILTER (WHERE place <= 10) + sum(rev_c)) // (2 * sum(rev_c)) AS DECIMAL(38,0)) * 0.01
                      AS DECIMAL(5,2)) END AS top_pct
FROM (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY rev_c DESC) AS place
      FROM (SELECT CAST(purchase_date_key // 10000 AS INTEGER) AS year, CAST(purchase_date_key // 100 % 100 AS INTEGER) AS month,
                   seller_key, coalesce(sum(price_c), 0) AS rev_c
            FROM fact_c WHERE seller_key <> -1 GROUP BY ALL))
GROUP BY year, month
