-- Expected result of the silver_order_items query, stated in DuckDB SQL over the bronze tables.
WITH typed_order_items AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(order_item_id AS INTEGER) END AS order_item_id, product_id, seller_id, shipping_limit_date,
        CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(12,2)) END AS price, CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(12,2)) END AS freight_value, landed_file
    FROM bronze_order_items
),
silver_order_items AS (
    SELECT * FROM typed_order_items WHERE price IS NOT NULL AND price > 0
)
SELECT * FROM silver_order_items
