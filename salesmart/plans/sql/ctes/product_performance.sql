-- uses: fact_sales
product_performance AS (
    SELECT product_key, product_number, category, revenue, quantity, cost,
           revenue - cost AS margin,
           CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS category_rank
    FROM (
        SELECT f.product_key, p.product_number, p.category,
               CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
               CAST(sum(f.quantity) AS BIGINT) AS quantity,
               CAST(sum(CAST(f.quantity AS BIGINT) * p.product_cost) AS BIGINT) AS cost
        FROM fact_sales f
        JOIN dim_products p ON f.product_key = p.product_key
        GROUP BY f.product_key, p.product_number, p.category
    ) per_product
)
