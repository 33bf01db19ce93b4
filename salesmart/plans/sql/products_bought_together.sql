-- uses: fact_sales, dim_products
WITH baskets AS (
    SELECT DISTINCT f.order_number, upper(rtrim(p.product_number, ' ')) AS product
    FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_number IS NOT NULL AND p.product_number IS NOT NULL
),
sizes AS (SELECT product, count(*) AS orders FROM baskets GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_number) FROM baskets)::DOUBLE / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.product < b.product
JOIN sizes x ON x.product = a.product JOIN sizes y ON y.product = b.product
GROUP BY a.product, b.product
