-- Expected result of the cast_failure_report query, stated in DuckDB SQL over the bronze tables.
SELECT 'orders' AS silver_table, 'order_purchase_timestamp' AS column_name, 'timestamp' AS target_type, COUNT(order_purchase_timestamp) AS non_null_text, COUNT(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND (TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) IS NULL) AS failed_casts FROM bronze_orders
UNION ALL
SELECT 'orders' AS silver_table, 'order_approved_at' AS column_name, 'timestamp' AS target_type, COUNT(order_approved_at) AS non_null_text, COUNT(*) FILTER (WHERE order_approved_at IS NOT NULL AND (TRY_STRPTIME(order_approved_at, '%Y-%m-%d %H:%M:%S')) IS NULL) AS failed_casts FROM bronze_orders
UNION ALL
SELECT 'orders' AS silver_table, 'order_delivered_carrier_date' AS column_name, 'timestamp' AS target_type, COUNT(order_delivered_carrier_date) AS non_null_text, COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND (TRY_STRPTIME(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')) IS NULL) AS failed_casts FROM bronze_orders
UNION ALL
SELECT 'orders' AS silver_table, 'order_delivered_customer_date' AS column_name, 'timestamp' AS target_type, COUNT(order_delivered_customer_date) AS non_null_text, COUNT(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND (TRY_STRPTIME(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')) IS NULL) AS failed_casts FROM bronze_orders
UNION ALL
SELECT 'orders' AS silver_table, 'order_estimated_delivery_date' AS column_name, 'timestamp' AS target_type, COUNT(order_estimated_delivery_date) AS non_null_text, COUNT(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND (TRY_STRPTIME(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')) IS NULL) AS failed_casts FROM bronze_orders
UNION ALL
SELECT 'order_items' AS silver_table, 'order_item_id' AS column_name, 'int' AS target_type, COUNT(order_item_id) AS non_null_text, COUNT(*) FILTER (WHERE order_item_id IS NOT NULL AND (CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(order_item_id AS INTEGER) END) IS NULL) AS failed_casts FROM bronze_order_items
UNION ALL
SELECT 'order_items' AS silver_table, 'price' AS column_name, 'decimal(12,2)' AS target_type, COUNT(price) AS non_null_text, COUNT(*) FILTER (WHERE price IS NOT NULL AND (CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(12,2)) END) IS NULL) AS failed_casts FROM bronze_order_items
UNION ALL
SELECT 'order_items' AS silver_table, 'freight_value' AS column_name, 'decimal(12,2)' AS target_type, COUNT(freight_value) AS non_null_text, COUNT(*) FILTER (WHERE freight_value IS NOT NULL AND (CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(12,2)) END) IS NULL) AS failed_casts FROM bronze_order_items
UNION ALL
SELECT 'products' AS silver_table, 'product_name_lenght' AS column_name, 'int' AS target_type, COUNT(product_name_lenght) AS non_null_text, COUNT(*) FILTER (WHERE product_name_lenght IS NOT NULL AND (CASE WHEN regexp_full_match(product_name_lenght, '[+-]?[0-9]+') THEN TRY_CAST(product_name_lenght AS INTEGER) END) IS NULL) AS failed_casts FROM bronze_products
UNION ALL
SELECT 'products' AS silver_table, 'product_description_lenght' AS column_name, 'int' AS target_type, COUNT(product_description_lenght) AS non_null_text, COUNT(*) FILTER (WHERE product_description_lenght IS NOT NULL AND (CASE WHEN regexp_full_match(product_description_lenght, '[+-]?[0-9]+') THEN TRY_CAST(product_description_lenght AS INTEGER) END) IS NULL) AS failed_casts FROM bronze_products
UNION ALL
SELECT 'products' AS silver_table, 'product_photos_qty' AS column_name, 'int' AS target_type, COUNT(product_photos_qty) AS non_null_text, COUNT(*) FILTER (WHERE product_photos_qty IS NOT NULL AND (CASE WHEN regexp_full_match(product_photos_qty, '[+-]?[0-9]+') THEN TRY_CAST(product_photos_qty AS INTEGER) END) IS NULL) AS failed_casts FROM bronze_products
UNION ALL
SELECT 'products' AS silver_table, 'product_weight_g' AS column_name, 'double' AS target_type, COUNT(product_weight_g) AS non_null_text, COUNT(*) FILTER (WHERE product_weight_g IS NOT NULL AND (TRY_CAST(product_weight_g AS DOUBLE)) IS NULL) AS failed_casts FROM bronze_products
UNION ALL
SELECT 'products' AS silver_table, 'product_length_cm' AS column_name, 'double' AS target_type, COUNT(product_length_cm) AS non_null_text, COUNT(*) FILTER (WHERE product_length_cm IS NOT NULL AND (TRY_CAST(product_length_cm AS DOUBLE)) IS NULL) AS failed_casts FROM bronze_products
UNION ALL
SELECT 'products' AS silver_table, 'product_height_cm' AS column_name, 'double' AS target_type, COUNT(product_height_cm) AS non_null_text, COUNT(*) FILTER (WHERE product_height_cm IS NOT NULL AND (TRY_CAST(product_height_cm AS DOUBLE)) IS NULL) AS failed_casts FROM bronze_products
UNION ALL
SELECT 'products' AS silver_table, 'product_width_cm' AS column_name, 'double' AS target_type, COUNT(product_width_cm) AS non_null_text, COUNT(*) FILTER (WHERE product_width_cm IS NOT NULL AND (TRY_CAST(product_width_cm AS DOUBLE)) IS NULL) AS failed_casts FROM bronze_products
UNION ALL
SELECT 'geolocation' AS silver_table, 'geolocation_lat' AS column_name, 'double' AS target_type, COUNT(geolocation_lat) AS non_null_text, COUNT(*) FILTER (WHERE geolocation_lat IS NOT NULL AND (TRY_CAST(geolocation_lat AS DOUBLE)) IS NULL) AS failed_casts FROM bronze_geolocation
UNION ALL
SELECT 'geolocation' AS silver_table, 'geolocation_lng' AS column_name, 'double' AS target_type, COUNT(geolocation_lng) AS non_null_text, COUNT(*) FILTER (WHERE geolocation_lng IS NOT NULL AND (TRY_CAST(geolocation_lng AS DOUBLE)) IS NULL) AS failed_casts FROM bronze_geolocation
UNION ALL
SELECT 'order_payments' AS silver_table, 'payment_sequential' AS column_name, 'int' AS target_type, COUNT(payment_sequential) AS non_null_text, COUNT(*) FILTER (WHERE payment_sequential IS NOT NULL AND (CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END) IS NULL) AS failed_casts FROM bronze_order_payments
UNION ALL
SELECT 'order_payments' AS silver_table, 'payment_installments' AS column_name, 'int' AS target_type, COUNT(payment_installments) AS non_null_text, COUNT(*) FILTER (WHERE payment_installments IS NOT NULL AND (CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END) IS NULL) AS failed_casts FROM bronze_order_payments
UNION ALL
SELECT 'order_payments' AS silver_table, 'payment_value' AS column_name, 'decimal(12,2)' AS target_type, COUNT(payment_value) AS non_null_text, COUNT(*) FILTER (WHERE payment_value IS NOT NULL AND (CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(12,2)) END) IS NULL) AS failed_casts FROM bronze_order_payments
UNION ALL
SELECT 'order_reviews' AS silver_table, 'review_score' AS column_name, 'int' AS target_type, COUNT(review_score) AS non_null_text, COUNT(*) FILTER (WHERE review_score IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END) IS NULL) AS failed_casts FROM bronze_order_reviews
