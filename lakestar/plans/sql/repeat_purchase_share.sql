-- Expected result of the repeat_purchase_share query, stated in DuckDB SQL over the bronze tables.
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
)
, person AS (SELECT customer_id, MAX(customer_unique_id) AS person FROM silver_customers GROUP BY 1),
o AS (SELECT c.order_id, p.person, c.order_purchase_timestamp AS t FROM current_orders c JOIN person p ON p.customer_id = c.customer_id
      WHERE c.order_purchase_timestamp IS NOT NULL),
f AS (SELECT person, MIN(t) AS first_t FROM o GROUP BY 1)
SELECT CAST(year(o.t) AS INTEGER) AS year, CAST(month(o.t) AS INTEGER) AS month, COUNT(*) AS orders,
    COUNT(*) FILTER (WHERE o.t = f.first_t) AS first_orders, COUNT(*) - COUNT(*) FILTER (WHERE o.t = f.first_t) AS repeat_orders
FROM o JOIN f ON f.person IS NOT DISTINCT FROM o.person GROUP BY 1, 2
