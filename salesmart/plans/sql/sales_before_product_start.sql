-- uses: fact_sales
SELECT f.product_key, p.product_number, count(*) AS lines, min(f.order_date) AS earliest_order, p.start_date
FROM fact_sales f
JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL AND p.start_date IS NOT NULL AND f.order_date < p.start_date
GROUP BY f.product_key, p.product_number, p.start_date
