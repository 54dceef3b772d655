-- Expected result of the fct_order_payments query, stated in DuckDB SQL over the bronze tables.
WITH silver_order_payments AS (
    SELECT order_id, CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END AS payment_sequential, payment_type,
        CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END AS payment_installments, CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(12,2)) END AS payment_value,
        landed_file
    FROM bronze_order_payments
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
dim_date AS (
    SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(month(d) AS INTEGER) AS month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
        dayofweek(d) IN (0, 6) AS is_weekend
    FROM generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS t(d)
),
fct_order_payments AS (
    SELECT p.order_id, p.payment_sequential, p.payment_type, b.sk_customer, dd.date_day AS sk_date,
        p.payment_value, p.payment_installments
    FROM silver_order_payments p
    LEFT JOIN bridge b ON b.order_id = p.order_id
    LEFT JOIN dim_date dd ON dd.date_day = CAST(b.order_purchase_timestamp AS DATE)
)
SELECT * FROM fct_order_payments
