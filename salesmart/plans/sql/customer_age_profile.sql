-- uses: fact_sales
WITH bands AS (
    SELECT customer_key,
           CAST(floor(date_part('year', age(TIMESTAMP '2025-01-01 00:00:00', CAST(birth_date AS TIMESTAMP))) / 10)
                * 10 AS INTEGER) AS age_band
    FROM dim_customers
),
customers AS (SELECT age_band, count(DISTINCT customer_key) AS customers FROM bands GROUP BY age_band),
sales AS (
    SELECT b.age_band, count(*) AS lines, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount
    FROM fact_sales f JOIN bands b ON f.customer_key = b.customer_key
    GROUP BY b.age_band
)
SELECT c.age_band, c.customers, coalesce(s.lines, 0) AS lines, s.sales_amount
FROM customers c
LEFT JOIN sales s ON c.age_band IS NOT DISTINCT FROM s.age_band
