-- Expected result of the review_response_time_by_month query, stated in DuckDB SQL over the bronze tables.
WITH silver_order_reviews AS (
    SELECT review_id, order_id, CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END AS review_score, review_comment_title,
        review_comment_message, review_creation_date, review_answer_timestamp, landed_file
    FROM bronze_order_reviews
)
, r AS (SELECT CAST(TRY_STRPTIME(regexp_extract(review_creation_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( .*)?$', 1), '%Y-%m-%d') AS DATE) AS created, TRY_STRPTIME(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS answered_at FROM silver_order_reviews)
SELECT CAST(year(created) AS INTEGER) AS year, CAST(month(created) AS INTEGER) AS month, COUNT(*) AS reviews,
    COUNT(answered_at) AS answered, AVG(epoch(answered_at) - epoch(CAST(created AS TIMESTAMP))) / 3600.0 AS avg_response_hours
FROM r WHERE created IS NOT NULL GROUP BY 1, 2
