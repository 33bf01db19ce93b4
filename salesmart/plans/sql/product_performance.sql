-- uses: product_performance
SELECT * FROM product_performance
