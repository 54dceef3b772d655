-- Expected result of the silver_rule_report query, stated in DuckDB SQL over the bronze tables.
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
typed_order_items AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(order_item_id AS INTEGER) END AS order_item_id, product_id, seller_id, shipping_limit_date,
        CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(12,2)) END AS price, CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(12,2)) END AS freight_value, landed_file
    FROM bronze_order_items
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
)
SELECT 'customers' AS silver_table, 'customer_id_is_not_null' AS rule, 'drop' AS action, COUNT(*) FILTER (WHERE customer_id IS NULL) AS failed FROM bronze_customers
UNION ALL SELECT 'customers', 'zip_code_valid', 'drop', COUNT(*) FILTER (WHERE NOT COALESCE((CASE WHEN regexp_full_match(customer_zip_code_prefix, '[+-]?[0-9]+') THEN TRY_CAST(customer_zip_code_prefix AS INTEGER) END) BETWEEN 0 AND 99999, FALSE)) FROM bronze_customers
UNION ALL SELECT 'orders', 'order_id_not_null', 'drop', COUNT(*) FILTER (WHERE order_id IS NULL) FROM typed_orders
UNION ALL SELECT 'orders', 'customer_id_not_null', 'drop', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM typed_orders
UNION ALL SELECT 'orders', 'order_status_valid', 'drop', COUNT(*) FILTER (WHERE NOT COALESCE(order_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'), FALSE)) FROM typed_orders
UNION ALL SELECT 'order_items', 'price_is_valid', 'drop', COUNT(*) FILTER (WHERE NOT COALESCE(price > 0, FALSE)) FROM typed_order_items
UNION ALL SELECT 'products', 'product_id_not_null', 'drop', COUNT(*) FILTER (WHERE product_id IS NULL) FROM typed_products
UNION ALL SELECT 'products', 'weight_valid', 'drop', COUNT(*) FILTER (WHERE product_weight_g <= 0) FROM typed_products
UNION ALL SELECT 'products', 'length_valid', 'drop', COUNT(*) FILTER (WHERE product_length_cm <= 0) FROM typed_products
UNION ALL SELECT 'products', 'height_valid', 'drop', COUNT(*) FILTER (WHERE product_height_cm <= 0) FROM typed_products
UNION ALL SELECT 'products', 'width_valid', 'drop', COUNT(*) FILTER (WHERE product_width_cm <= 0) FROM typed_products
UNION ALL SELECT 'products', 'product_category_name_not_null', 'warn', COUNT(*) FILTER (WHERE product_category_name IS NULL) FROM typed_products
