-- uses: fact_sales
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS rows, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM fact_sales
GROUP BY 1
