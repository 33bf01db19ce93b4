-- uses: customer_summary
SELECT * FROM customer_summary
