-- uses: order_totals
SELECT * FROM order_totals
