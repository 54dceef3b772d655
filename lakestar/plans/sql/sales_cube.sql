-- Expected result of the sales_cube query: item sales by every subset of four attributes.
WITH fact AS ({fct_order_items}),
people AS ({dim_customer}),
sellers AS ({dim_seller}),
products AS ({dim_product}),
sold AS (
    SELECT f.*, CAST(date_trunc('month', f.sk_date) AS DATE) AS purchase_month, p.state AS customer_state, s.seller_state
    FROM fact f
    LEFT JOIN people p ON p.sk_customer = f.sk_customer
    LEFT JOIN sellers s ON s.sk_seller = f.sk_seller
),
all_sold AS (
    SELECT FALSE AS by_category, sold.*, NULL AS english_category_name FROM sold
    UNION ALL
    SELECT TRUE, sold.*, d.english_category_name FROM sold LEFT JOIN products d ON d.sk_product = sold.sk_product
)
SELECT
    concat_ws(',',
        CASE WHEN GROUPING(purchase_month) = 0 THEN 'purchase_month' END,
        CASE WHEN GROUPING(customer_state) = 0 THEN 'customer_state' END,
        CASE WHEN GROUPING(seller_state) = 0 THEN 'seller_state' END,
        CASE WHEN by_category THEN 'english_category_name' END) AS attributes,
    purchase_month, customer_state, seller_state, english_category_name,
    COUNT(*) AS items, CAST(SUM(price) AS DECIMAL(22,2)) AS revenue, CAST(SUM(freight_value) AS DECIMAL(22,2)) AS freight,
    COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT sk_customer) AS buyers
FROM all_sold
GROUP BY by_category, english_category_name, CUBE (purchase_month, customer_state, seller_state)
