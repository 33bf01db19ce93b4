-- uses: product_performance
SELECT category, product_key, product_number, revenue, category_rank
FROM product_performance
WHERE revenue IS NOT NULL AND category_rank <= 5
