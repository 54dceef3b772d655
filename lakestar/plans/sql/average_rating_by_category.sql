-- Expected result of the average_rating_by_category query, stated in DuckDB SQL over the bronze tables.
WITH typed_order_items AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(order_item_id AS INTEGER) END AS order_item_id, product_id, seller_id, shipping_limit_date,
        CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(12,2)) END AS price, CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(12,2)) END AS freight_value, landed_file
    FROM bronze_order_items
),
silver_order_items AS (
    SELECT * FROM typed_order_items WHERE price IS NOT NULL AND price > 0
),
typed_orders AS (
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
silver_customers AS (
    SELECT * FROM bronze_customers
    WHERE customer_id IS NOT NULL
      AND COALESCE((CASE WHEN regexp_full_match(customer_zip_code_prefix, '[+-]?[0-9]+') THEN TRY_CAST(customer_zip_code_prefix AS INTEGER) END) BETWEEN 0 AND 99999, FALSE)
),
silver_geolocation AS (
    SELECT geolocation_zip_code_prefix,
        TRY_CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
        TRY_CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
        geolocation_city, geolocation_state, landed_file
    FROM bronze_geolocation
),
geo_mean AS (
    SELECT geolocation_zip_code_prefix AS zip, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
    FROM silver_geolocation GROUP BY 1
),
geo_city AS (
    SELECT zip, city FROM (
        SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city,
            ROW_NUMBER() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY COUNT(*) DESC, geolocation_city) AS rn
        FROM silver_geolocation WHERE geolocation_city IS NOT NULL GROUP BY 1, 2
    ) WHERE rn = 1
),
geo_state AS (
    SELECT zip, state FROM (
        SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
            ROW_NUMBER() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY COUNT(*) DESC, geolocation_state) AS rn
        FROM silver_geolocation WHERE geolocation_state IS NOT NULL GROUP BY 1, 2
    ) WHERE rn = 1
),
int_geolocation AS (
    SELECT m.zip AS zip_code_prefix, m.lat, m.lng, c.city, s.state
    FROM geo_mean m
    LEFT JOIN geo_city c ON c.zip IS NOT DISTINCT FROM m.zip
    LEFT JOIN geo_state s ON s.zip IS NOT DISTINCT FROM m.zip
),
latest_customer AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY customer_unique_id
            ORDER BY customer_id DESC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
                     customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
        FROM silver_customers
    ) WHERE rn = 1
),
dim_customer AS (
    SELECT md5(COALESCE(c.customer_unique_id, '_dbt_utils_surrogate_key_null_')) AS sk_customer, c.customer_unique_id,
        c.customer_zip_code_prefix AS zip_code_prefix, c.customer_city AS city, c.customer_state AS state,
        g.lat AS latitude, g.lng AS longitude
    FROM latest_customer c LEFT JOIN int_geolocation g ON g.zip_code_prefix = c.customer_zip_code_prefix
),
bridge AS (
    SELECT o.order_id, o.order_status, o.order_purchase_timestamp, d.sk_customer
    FROM silver_orders o
    LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
    LEFT JOIN dim_customer d ON d.customer_unique_id = c.customer_unique_id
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
silver_category_translation AS (SELECT * FROM bronze_category_translation),
dim_product AS (
    SELECT md5(COALESCE(p.product_id, '_dbt_utils_surrogate_key_null_')) AS sk_product, p.product_id,
        p.product_category_name AS category_name, t.product_category_name_english AS english_category_name,
        p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM silver_products p
    LEFT JOIN silver_category_translation t ON t.product_category_name = p.product_category_name
),
silver_sellers AS (SELECT * FROM bronze_sellers),
dim_seller AS (
    SELECT md5(COALESCE(s.seller_id, '_dbt_utils_surrogate_key_null_')) AS sk_seller, s.seller_id, s.seller_zip_code_prefix,
        s.seller_city, s.seller_state, g.lat AS latitude, g.lng AS longitude
    FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY seller_id
            ORDER BY seller_zip_code_prefix ASC NULLS LAST, seller_city ASC NULLS LAST, seller_state ASC NULLS LAST) AS rn
        FROM silver_sellers
    ) s LEFT JOIN int_geolocation g ON g.zip_code_prefix = s.seller_zip_code_prefix
    WHERE s.rn = 1
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(month(d) AS INTEGER) AS month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
        dayofweek(d) IN (0, 6) AS is_weekend
    FROM generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS t(d)
),
fct_order_items AS (
    SELECT i.order_id, i.order_item_id, b.order_status, b.sk_customer, p.sk_product, s.sk_seller,
        dd.date_day AS sk_date, i.price, i.freight_value
    FROM silver_order_items i
    LEFT JOIN bridge b ON b.order_id = i.order_id
    LEFT JOIN dim_product p ON p.product_id = i.product_id
    LEFT JOIN dim_seller s ON s.seller_id = i.seller_id
    LEFT JOIN dim_date dd ON dd.date_day = CAST(b.order_purchase_timestamp AS DATE)
),
silver_order_reviews AS (
    SELECT review_id, order_id, CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END AS review_score, review_comment_title,
        review_comment_message, review_creation_date, review_answer_timestamp, landed_file
    FROM bronze_order_reviews
),
fct_order_reviews AS (
    SELECT r.review_id, r.order_id, b.sk_customer, dd.date_day AS sk_date, r.review_score,
        r.review_comment_message, r.review_creation_date
    FROM silver_order_reviews r
    LEFT JOIN bridge b ON b.order_id = r.order_id
    LEFT JOIN dim_date dd ON dd.date_day = CAST(TRY_STRPTIME(regexp_extract(r.review_creation_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( .*)?$', 1), '%Y-%m-%d') AS DATE)
)
, pairs AS (
    SELECT DISTINCT f.order_id, p.english_category_name
    FROM fct_order_items f LEFT JOIN dim_product p ON p.sk_product = f.sk_product
)
SELECT pairs.english_category_name, COUNT(*) AS reviews, AVG(r.review_score) AS avg_score
FROM fct_order_reviews r JOIN pairs ON pairs.order_id = r.order_id
GROUP BY 1
