-- uses: fact_sales
WITH per_customer AS (
    SELECT customer_key, CAST(year(min(order_date)) AS INTEGER) AS first_year,
           count(DISTINCT order_number) AS orders
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key
)
SELECT first_year, count(*) AS customers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM per_customer
GROUP BY first_year
