SELECT cntry,
       CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS country,
       count(*) AS rows
FROM erp_loc_a101
GROUP BY cntry
