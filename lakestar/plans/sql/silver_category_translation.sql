-- Expected result of the silver_category_translation query, stated in DuckDB SQL over the bronze tables.
WITH silver_category_translation AS (SELECT * FROM bronze_category_translation)
SELECT * FROM silver_category_translation
