-- Expected result of the silver_sellers query, stated in DuckDB SQL over the bronze tables.
WITH silver_sellers AS (SELECT * FROM bronze_sellers)
SELECT * FROM silver_sellers
