-- uses: customer_summary
WITH spend AS (SELECT customer_key, coalesce(sales_amount, 0) AS spend FROM customer_summary),
ranked AS (
    SELECT spend,
           CAST(ceil(10 * row_number() OVER (ORDER BY spend DESC, customer_key ASC) / count(*) OVER ()) AS INTEGER)
               AS decile
    FROM spend
),
per_decile AS (
    SELECT decile, count(*) AS customers, CAST(sum(spend) AS BIGINT) AS revenue,
           min(spend) AS min_spend, max(spend) AS max_spend
    FROM ranked
    GROUP BY decile
)
SELECT decile, customers, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS share,
       min_spend, max_spend
FROM per_decile
