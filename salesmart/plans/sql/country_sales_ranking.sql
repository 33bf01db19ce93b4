-- uses: fact_sales
WITH per_country AS (
    SELECT c.country,
           CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
           count(DISTINCT f.customer_key) AS customers,
           count(DISTINCT f.order_number) AS orders
    FROM fact_sales f
    LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    GROUP BY c.country
)
SELECT country, revenue, customers, orders,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS share,
       CAST(1 + (SELECT count(*) FROM per_country o WHERE o.revenue > per_country.revenue) AS INTEGER) AS revenue_rank
FROM per_country
