-- Expected result of the review_score_vs_delivery_delay query, stated in DuckDB SQL over the bronze tables.
WITH typed_orders AS (
    SELECT order_id, customer_id, order_status,
        TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
        TRY_STRPTIME(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
        TRY_STRPTIME(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
        TRY_STRPTIME(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
        TRY_STRPTIME(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date,
        landed_file
    FROM bronze_orders
),
silver_orders AS (
    SELECT * FROM typed_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
),
current_orders AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY order_id
            ORDER BY landed_file.file_modification_time DESC NULLS LAST, order_status DESC NULLS LAST,
                order_delivered_customer_date DESC NULLS LAST, customer_id DESC NULLS LAST,
                order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                order_delivered_carrier_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST,
                landed_file.file_name DESC NULLS LAST) AS rn
        FROM silver_orders
    ) WHERE rn = 1
),
silver_order_reviews AS (
    SELECT review_id, order_id, CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END AS review_score, review_comment_title,
        review_comment_message, review_creation_date, review_answer_timestamp, landed_file
    FROM bronze_order_reviews
)
SELECT CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS INTEGER) AS delay_days,
    COUNT(*) AS reviews, AVG(r.review_score) AS avg_score
FROM silver_order_reviews r JOIN current_orders o ON o.order_id = r.order_id
WHERE r.review_score IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1
