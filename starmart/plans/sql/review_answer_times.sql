-- Reference result of review_answer_times; appended to warehouse.sql.
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       count(*) AS reviews, count(review_comment_message) AS with_comment,
       CASE WHEN count(CAST(epoch(answered_at) - epoch(created_at) AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(sum(CAST(epoch(answered_at) - epoch(created_at) AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(epoch(answered_at) - epoch(created_at) AS HUGEINT))) + 3600 * count(CAST(epoch(answered_at) - epoch(created_at) AS HUGEINT))) // (2 * 3600 * count(CAST(epoch(answered_at) - epoch(created_at) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_answer_hours
FROM (SELECT DISTINCT *, strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS created_at,
             strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS answered_at FROM stg_reviews)
GROUP BY 1, 2
