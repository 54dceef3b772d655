-- Expected result of the silver_order_reviews query, stated in DuckDB SQL over the bronze tables.
WITH silver_order_reviews AS (
    SELECT review_id, order_id, CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END AS review_score, review_comment_title,
        review_comment_message, review_creation_date, review_answer_timestamp, landed_file
    FROM bronze_order_reviews
)
SELECT * FROM silver_order_reviews
