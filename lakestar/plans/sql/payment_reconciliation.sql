-- Expected result of the payment_reconciliation query, stated in DuckDB SQL over the bronze tables.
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
typed_order_items AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(order_item_id AS INTEGER) END AS order_item_id, product_id, seller_id, shipping_limit_date,
        CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(12,2)) END AS price, CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(12,2)) END AS freight_value, landed_file
    FROM bronze_order_items
),
silver_order_items AS (
    SELECT * FROM typed_order_items WHERE price IS NOT NULL AND price > 0
),
silver_order_payments AS (
    SELECT order_id, CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END AS payment_sequential, payment_type,
        CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END AS payment_installments, CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(12,2)) END AS payment_value,
        landed_file
    FROM bronze_order_payments
)
, i AS (SELECT order_id, SUM(price + COALESCE(freight_value, 0)) AS t FROM silver_order_items GROUP BY 1),
p AS (SELECT order_id, SUM(payment_value) AS t FROM silver_order_payments GROUP BY 1),
x AS (SELECT o.order_id, CAST(COALESCE(i.t, 0) AS DECIMAL(23,2)) AS items_total, CAST(COALESCE(p.t, 0) AS DECIMAL(22,2)) AS paid_total
      FROM current_orders o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id)
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(24,2)) AS difference FROM x
WHERE items_total <> paid_total
