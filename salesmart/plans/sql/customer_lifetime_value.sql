-- uses: fact_sales, dim_customers
WITH value AS (
    SELECT f.customer_key, c.customer_id,
           CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS spend,
           count(DISTINCT f.order_number) AS orders,
           CAST(max(f.order_date) - min(f.order_date) AS INTEGER) AS tenure_days
    FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
    GROUP BY ALL
)
SELECT *, ((rank() OVER (ORDER BY spend) - 1) + (rank() OVER (ORDER BY orders) - 1)
           + (rank() OVER (ORDER BY coalesce(tenure_days, 0)) - 1)) / (3.0 * count(*) OVER ()) AS value_score
FROM value
