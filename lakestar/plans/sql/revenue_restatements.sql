-- Expected result of the revenue_restatements query, stated in DuckDB SQL over the bronze tables:
-- the revenue known after each landing month is computed anew from all rows known by then.
WITH known_orders AS (
    SELECT order_id, customer_id, order_status, landed_file,
        TRY_STRPTIME(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchased,
        TRY_STRPTIME(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered,
        CAST(date_trunc('month', landed_file.file_modification_time AT TIME ZONE 'UTC') AS DATE) AS landed
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
),
known_items AS (
    SELECT * FROM (
        SELECT order_id, CAST(date_trunc('month', landed_file.file_modification_time AT TIME ZONE 'UTC') AS DATE) AS landed,
            CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(12,2)) END AS price
        FROM bronze_order_items
    ) WHERE price > 0
),
months AS (
    SELECT landed AS known_month FROM known_orders UNION SELECT landed FROM known_items
),
current_orders AS (
    SELECT known_month, order_id, CAST(date_trunc('month', purchased) AS DATE) AS purchase_month
    FROM months JOIN known_orders ON landed <= known_month
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY known_month, order_id
        ORDER BY landed_file.file_modification_time DESC, order_status DESC, delivered DESC NULLS LAST, customer_id DESC, purchased DESC NULLS LAST) = 1
),
revenues AS (
    SELECT known_month, purchase_month, SUM(price) AS revenue
    FROM current_orders JOIN known_items USING (order_id)
    WHERE landed <= known_month AND purchase_month IS NOT NULL
    GROUP BY ALL
),
every_month AS (
    SELECT purchase_month, known_month, COALESCE(revenue, 0) AS revenue
    FROM (SELECT DISTINCT purchase_month FROM revenues) CROSS JOIN months LEFT JOIN revenues USING (purchase_month, known_month)
),
compared AS (
    SELECT *, revenue - LAG(revenue, 1, 0) OVER (PARTITION BY purchase_month ORDER BY known_month) AS change FROM every_month
)
SELECT purchase_month, known_month, revenue, change FROM compared WHERE change <> 0
