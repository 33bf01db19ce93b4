-- uses: fact_sales
WITH yearly AS (
    SELECT product_key,
           CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount
    FROM fact_sales
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT y.product_key, y.order_year, y.sales_amount,
       avg(y.sales_amount) OVER (PARTITION BY y.product_key) AS avg_sales,
       y.sales_amount - avg(y.sales_amount) OVER (PARTITION BY y.product_key) AS diff_from_avg,
       p.sales_amount AS previous_year_sales,
       y.sales_amount - p.sales_amount AS diff_from_previous
FROM yearly y
LEFT JOIN yearly p ON p.product_key = y.product_key AND p.order_year = y.order_year - 1
