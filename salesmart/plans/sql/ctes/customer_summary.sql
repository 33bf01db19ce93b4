-- uses: fact_sales
customer_summary AS (
    SELECT customer_key,
           count(DISTINCT order_number) AS orders,
           count(*) AS lines,
           CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
           CAST(sum(quantity) AS BIGINT) AS quantity,
           count(DISTINCT product_key) AS products,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
)
