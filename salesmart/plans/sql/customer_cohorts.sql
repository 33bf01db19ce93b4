-- uses: fact_sales
WITH ordered AS (
    SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (SELECT customer_key, min(month) AS cohort_month FROM ordered GROUP BY customer_key),
activity AS (
    SELECT f.cohort_month,
           CAST(date_diff('month', f.cohort_month, o.month) AS INTEGER) AS months_since,
           count(DISTINCT o.customer_key) AS active_customers
    FROM ordered o JOIN firsts f USING (customer_key)
    GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
       a.active_customers / s.cohort_size AS retention
FROM activity a JOIN sizes s USING (cohort_month)
