-- uses: fact_sales
WITH dates AS (
    SELECT DISTINCT customer_key, order_date
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
gaps AS (
    SELECT customer_key, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM dates
)
SELECT customer_key, count(*) AS order_dates,
       (max(order_date) - min(order_date)) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps
GROUP BY customer_key
HAVING count(*) >= 2
