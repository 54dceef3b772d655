-- Expected result of the daily_order_counts query, stated in DuckDB SQL over the bronze tables.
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
)
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, COUNT(DISTINCT order_id) AS orders
FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
