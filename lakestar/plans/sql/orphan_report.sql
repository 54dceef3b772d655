-- Expected result of the orphan_report query, stated in DuckDB SQL over the bronze tables.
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
typed_order_items AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(order_item_id AS INTEGER) END AS order_item_id, product_id, seller_id, shipping_limit_date,
        CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(12,2)) END AS price, CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(12,2)) END AS freight_value, landed_file
    FROM bronze_order_items
),
silver_order_items AS (
    SELECT * FROM typed_order_items WHERE price IS NOT NULL AND price > 0
),
silver_order_payments AS (
    SELECT order_id, CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END AS payment_sequential, payment_type,
        CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END AS payment_installments, CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(12,2)) END AS payment_value,
        landed_file
    FROM bronze_order_payments
),
silver_order_reviews AS (
    SELECT review_id, order_id, CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END AS review_score, review_comment_title,
        review_comment_message, review_creation_date, review_answer_timestamp, landed_file
    FROM bronze_order_reviews
),
silver_customers AS (
    SELECT * FROM bronze_customers
    WHERE customer_id IS NOT NULL
      AND COALESCE((CASE WHEN regexp_full_match(customer_zip_code_prefix, '[+-]?[0-9]+') THEN TRY_CAST(customer_zip_code_prefix AS INTEGER) END) BETWEEN 0 AND 99999, FALSE)
),
typed_products AS (
    SELECT product_id, product_category_name,
        CASE WHEN regexp_full_match(product_name_lenght, '[+-]?[0-9]+') THEN TRY_CAST(product_name_lenght AS INTEGER) END AS product_name_lenght,
        CASE WHEN regexp_full_match(product_description_lenght, '[+-]?[0-9]+') THEN TRY_CAST(product_description_lenght AS INTEGER) END AS product_description_lenght,
        CASE WHEN regexp_full_match(product_photos_qty, '[+-]?[0-9]+') THEN TRY_CAST(product_photos_qty AS INTEGER) END AS product_photos_qty,
        TRY_CAST(product_weight_g AS DOUBLE) AS product_weight_g,
        TRY_CAST(product_length_cm AS DOUBLE) AS product_length_cm,
        TRY_CAST(product_height_cm AS DOUBLE) AS product_height_cm,
        TRY_CAST(product_width_cm AS DOUBLE) AS product_width_cm,
        landed_file
    FROM bronze_products
),
silver_products AS (
    SELECT * FROM typed_products
    WHERE product_id IS NOT NULL
      AND (product_weight_g IS NULL OR product_weight_g > 0)
      AND (product_length_cm IS NULL OR product_length_cm > 0)
      AND (product_height_cm IS NULL OR product_height_cm > 0)
      AND (product_width_cm IS NULL OR product_width_cm > 0)
),
silver_sellers AS (SELECT * FROM bronze_sellers)
SELECT 'order_items' AS child_table, 'order_id' AS child_column, 'orders' AS parent_table, COUNT(*) AS child_rows,
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_orders p WHERE p.order_id = c.order_id)) AS orphan_rows
FROM silver_order_items c WHERE c.order_id IS NOT NULL
UNION ALL SELECT 'order_payments', 'order_id', 'orders', COUNT(*),
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_orders p WHERE p.order_id = c.order_id))
FROM silver_order_payments c WHERE c.order_id IS NOT NULL
UNION ALL SELECT 'order_reviews', 'order_id', 'orders', COUNT(*),
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_orders p WHERE p.order_id = c.order_id))
FROM silver_order_reviews c WHERE c.order_id IS NOT NULL
UNION ALL SELECT 'orders', 'customer_id', 'customers', COUNT(*),
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customers p WHERE p.customer_id = c.customer_id))
FROM silver_orders c WHERE c.customer_id IS NOT NULL
UNION ALL SELECT 'order_items', 'product_id', 'products', COUNT(*),
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = c.product_id))
FROM silver_order_items c WHERE c.product_id IS NOT NULL
UNION ALL SELECT 'order_items', 'seller_id', 'sellers', COUNT(*),
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_sellers p WHERE p.seller_id = c.seller_id))
FROM silver_order_items c WHERE c.seller_id IS NOT NULL
