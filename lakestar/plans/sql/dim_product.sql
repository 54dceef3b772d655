-- Expected result of the dim_product query, stated in DuckDB SQL over the bronze tables.
WITH typed_products AS (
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
)
SELECT * FROM dim_product
