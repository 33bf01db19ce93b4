-- uses: order_totals
SELECT lines, count(*) AS orders, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       sum(sales_amount) / count(*) AS avg_order_value
FROM order_totals
GROUP BY lines
