-- Expected result of the silver_customers query, stated in DuckDB SQL over the bronze tables.
WITH silver_customers AS (
    SELECT * FROM bronze_customers
    WHERE customer_id IS NOT NULL
      AND COALESCE((CASE WHEN regexp_full_match(customer_zip_code_prefix, '[+-]?[0-9]+') THEN TRY_CAST(customer_zip_code_prefix AS INTEGER) END) BETWEEN 0 AND 99999, FALSE)
)
SELECT * FROM silver_customers
