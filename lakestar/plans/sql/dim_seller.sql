-- Expected result of the dim_seller query, stated in DuckDB SQL over the bronze tables.
WITH silver_sellers AS (SELECT * FROM bronze_sellers),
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
)
SELECT * FROM dim_seller
