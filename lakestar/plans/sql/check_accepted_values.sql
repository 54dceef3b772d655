-- Expected result of the check_accepted_values query, stated in DuckDB SQL over the bronze tables.
WITH silver_customers AS (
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
SELECT state, COUNT(*) AS n FROM dim_customer
WHERE state IS NOT NULL AND state NOT IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')
GROUP BY 1
