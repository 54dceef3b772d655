-- Expected result of the delivery_time_by_state query, stated in DuckDB SQL over the bronze tables.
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
)
, person AS (SELECT customer_id, MAX(customer_unique_id) AS customer_unique_id FROM silver_customers GROUP BY 1),
d AS (SELECT o.customer_id, (epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) / 86400.0 AS days
      FROM current_orders o WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL)
SELECT c.state, COUNT(*) AS orders, AVG(d.days) AS avg_days, MAX(d.days) AS max_days
FROM d LEFT JOIN person p ON p.customer_id = d.customer_id LEFT JOIN dim_customer c ON c.customer_unique_id = p.customer_unique_id
GROUP BY 1
