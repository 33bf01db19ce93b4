-- uses: silver_customers, silver_demographics
SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
       count(*) AS rows
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
GROUP BY 1, 2, 3
