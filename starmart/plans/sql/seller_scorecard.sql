-- Reference result of seller_scorecard; appended to warehouse.sql.
SELECT s.seller_id, s.state, CAST(sum(items) AS BIGINT) AS items, count(*) AS orders,
       CAST(CAST(sum(rev_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue, CAST(sum(delivered) AS BIGINT) AS delivered_items,
       CASE WHEN (sum(delivered)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (sum(late)) + (sum(delivered))) // (2 * (sum(delivered))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS late_pct,
       CASE WHEN count(review_score) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(review_score AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(review_score AS HUGEINT))) + count(review_score)) // (2 * count(review_score))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS avg_review
FROM (SELECT seller_key, order_id, count(*) AS items, sum(price_c) AS rev_c, count(actual_days) AS delivered,
             count(*) FILTER (WHERE is_late AND actual_days IS NOT NULL) AS late, max(review_score) AS review_score
      FROM fact_c GROUP BY seller_key, order_id) po
JOIN dim_seller s ON s.seller_key = po.seller_key
GROUP BY s.seller_id, s.state
