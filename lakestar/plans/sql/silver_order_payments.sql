-- Expected result of the silver_order_payments query, stated in DuckDB SQL over the bronze tables.
WITH silver_order_payments AS (
    SELECT order_id, CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END AS payment_sequential, payment_type,
        CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END AS payment_installments, CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(12,2)) END AS payment_value,
        landed_file
    FROM bronze_order_payments
)
SELECT * FROM silver_order_payments
