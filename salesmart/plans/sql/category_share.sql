-- uses: fact_sales
WITH per_category AS (
    SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
    FROM fact_sales f
    LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY p.category
)
SELECT category, revenue,
       CASE WHEN (SELECT sum(revenue) FROM per_category) <> 0
            THEN revenue / (SELECT sum(revenue) FROM per_category) END AS share
FROM per_category
