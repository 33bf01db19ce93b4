-- uses: fact_sales
WITH firsts AS (
    SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS month
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key
),
monthly AS (SELECT month, count(*) AS new_customers FROM firsts GROUP BY month)
SELECT month, new_customers, CAST(sum(new_customers) OVER (ORDER BY month) AS BIGINT) AS total_customers
FROM monthly
