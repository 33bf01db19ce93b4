-- uses: fact_sales
WITH monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
           count(DISTINCT customer_key) AS customers,
           count(*) AS lines
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
SELECT m.month, m.sales_amount, m.quantity, m.customers, m.lines,
       CAST(sum(m.sales_amount) OVER (ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_sales,
       m.sales_amount - p.sales_amount AS change_from_previous
FROM monthly m
LEFT JOIN monthly p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
