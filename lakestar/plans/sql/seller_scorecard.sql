-- Expected result of the seller_scorecard query: sellers' items, orders, handovers and reviews by month.
WITH orders AS (
    SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month
    FROM ({orders_current}) WHERE order_purchase_timestamp IS NOT NULL
),
items AS (
    SELECT i.seller_id, o.*, i.price, TRY_STRPTIME(i.shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS ship_by
    FROM ({silver_order_items}) i JOIN orders o ON o.order_id = i.order_id
    WHERE i.seller_id IS NOT NULL
),
reviews AS (
    SELECT s.seller_id, s.purchase_month, COUNT(*) AS reviews, AVG(r.review_score) AS avg_score
    FROM (SELECT DISTINCT seller_id, purchase_month, order_id FROM items) s
    JOIN ({silver_order_reviews}) r ON r.order_id = s.order_id
    WHERE r.review_score IS NOT NULL
    GROUP BY 1, 2
),
sales AS (
    SELECT seller_id, purchase_month, COUNT(*) AS items, CAST(SUM(price) AS DECIMAL(22,2)) AS revenue,
        COUNT(DISTINCT order_id) AS orders,
        COUNT(DISTINCT CASE WHEN order_status = 'canceled' THEN order_id END) AS canceled_orders,
        COUNT(CASE WHEN order_delivered_carrier_date IS NOT NULL AND ship_by IS NOT NULL THEN 1 END) AS handed_over,
        COUNT(CASE WHEN order_delivered_carrier_date > ship_by THEN 1 END) AS late_handovers
    FROM items GROUP BY 1, 2
)
SELECT s.*, COALESCE(r.reviews, 0) AS reviews, r.avg_score
FROM sales s LEFT JOIN reviews r ON r.seller_id = s.seller_id AND r.purchase_month = s.purchase_month
