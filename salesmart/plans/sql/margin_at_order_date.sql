-- uses: silver_sales
WITH versions AS (
    SELECT upper(rtrim(substr(prd_key, 7), ' ')) AS product_number, prd_id, prd_start_dt, coalesce(prd_cost, 0) AS cost
    FROM crm_prd_info
),
lines AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_order_dt AS day, sls_sales AS sales, sls_quantity AS quantity
    FROM silver_sales WHERE sls_order_dt IS NOT NULL
),
costed AS (
    SELECT l.*, (SELECT v.cost FROM versions v WHERE v.product_number = l.product_number AND CAST(v.prd_start_dt AS DATE) <= l.day
                 ORDER BY v.prd_start_dt DESC, v.prd_id DESC LIMIT 1) AS cost
    FROM lines l WHERE l.product_number IN (SELECT product_number FROM versions)
)
SELECT product_number, CAST(year(day) AS INTEGER) AS order_year, count(*) AS lines, count(*) - count(cost) AS uncosted_lines,
       CAST(sum(sales) FILTER (cost IS NOT NULL) AS BIGINT) AS revenue, CAST(sum(quantity * cost) AS BIGINT) AS cost,
       CAST(sum(sales) FILTER (cost IS NOT NULL) - sum(quantity * cost) AS BIGINT) AS margin
FROM costed GROUP BY ALL
