-- Expected result of the silver_geolocation query, stated in DuckDB SQL over the bronze tables.
WITH silver_geolocation AS (
    SELECT geolocation_zip_code_prefix,
        TRY_CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
        TRY_CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
        geolocation_city, geolocation_state, landed_file
    FROM bronze_geolocation
)
SELECT * FROM silver_geolocation
