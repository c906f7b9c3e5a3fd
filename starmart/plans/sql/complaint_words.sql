-- Reference result of complaint_words; appended to warehouse.sql.
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_reviews,
       CAST(CAST((2 * 10000 * count(*) FILTER (WHERE low) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS low_pct
FROM (SELECT DISTINCT review_id, low, lower(unnest(regexp_extract_all(review_comment_message, '[\p{L}\p{M}]+'))) AS word
      FROM (SELECT *, coalesce(bool_or(CAST(review_score AS INTEGER) <= 2) OVER (PARTITION BY review_id), false) AS low FROM stg_reviews))
GROUP BY word
