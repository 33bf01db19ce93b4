-- uses: fact_sales
WITH monthly AS (
    SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
           CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS sales_amount
    FROM fact_sales f
    LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.category, m.month, m.sales_amount,
       CAST(sum(m.sales_amount) OVER (PARTITION BY m.category ORDER BY m.month
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sales,
       m.sales_amount - p.sales_amount AS change_from_previous
FROM monthly m
LEFT JOIN monthly p ON p.category IS NOT DISTINCT FROM m.category
                   AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
