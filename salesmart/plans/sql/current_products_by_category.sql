-- uses: dim_products
SELECT category, count(*) AS product_count, CAST(sum(product_cost) AS BIGINT) AS total_cost
FROM dim_products
GROUP BY category
