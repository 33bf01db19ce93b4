SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sales_out,
       CASE WHEN sls_price < 0 THEN -sls_price
            WHEN sls_price = 0 OR sls_price IS NULL THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER)
            ELSE sls_price END AS price_out
FROM crm_sales_details
