-- Reference result of seller_revenue_share; appended to warehouse.sql.
SELECT CAST(row_number() OVER (ORDER BY rev_c IS NULL, rev_c DESC, seller_id) AS INTEGER) AS rank,
       seller_id, state, CAST(CAST(rev_c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue,
       CASE WHEN rev_c IS NULL THEN NULL
            ELSE CAST(CAST((2 * 10000 * rev_c + tot) // (2 * tot) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS share_pct
FROM (SELECT s.seller_id, s.state, sum(f.price_c) AS rev_c, sum(sum(f.price_c)) OVER () AS tot
      FROM fact_c f JOIN dim_seller s ON s.seller_key = f.seller_key GROUP BY s.seller_id, s.state)
