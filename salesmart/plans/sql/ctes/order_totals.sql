-- uses: fact_sales
order_totals AS (
    SELECT order_number,
           count(*) AS lines,
           CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
           CAST(sum(quantity) AS BIGINT) AS quantity,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           min(customer_key) AS customer_key,
           count(DISTINCT customer_key) AS customers
    FROM fact_sales
    GROUP BY order_number
)
