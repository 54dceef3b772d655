-- Expected result of the bronze_arrival_lag query, stated in DuckDB SQL over the bronze tables.
SELECT feed, lag_months, COUNT(*) AS rows FROM (
    SELECT 'orders' AS feed, CAST((year(e) - year(l)) * -12 + (month(l) - month(e)) AS INTEGER) AS lag_months FROM (
        SELECT TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS e, CAST(landed_file.file_modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS l FROM bronze_orders)
    UNION ALL
    SELECT 'order_reviews', CAST((year(e) - year(l)) * -12 + (month(l) - month(e)) AS INTEGER) FROM (
        SELECT CAST(TRY_STRPTIME(regexp_extract(review_creation_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( .*)?$', 1), '%Y-%m-%d') AS DATE) AS e, CAST(landed_file.file_modification_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS l FROM bronze_order_reviews)
) GROUP BY 1, 2
