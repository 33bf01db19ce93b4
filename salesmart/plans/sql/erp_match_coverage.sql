-- uses: silver_customers, silver_demographics, silver_locations
WITH customer_keys AS (SELECT upper(rtrim(cst_key, ' ')) AS k FROM silver_customers),
demo AS (SELECT upper(rtrim(cid, ' ')) AS k FROM silver_demographics),
loc AS (SELECT upper(rtrim(cid, ' ')) AS k FROM silver_locations),
per_customer AS (
    SELECT 'demographics' AS source, (SELECT count(*) FROM demo e WHERE e.k = c.k) AS n FROM customer_keys c
    UNION ALL
    SELECT 'locations', (SELECT count(*) FROM loc e WHERE e.k = c.k) FROM customer_keys c
),
classes AS (
    SELECT source, CASE WHEN n = 0 THEN '0' WHEN n = 1 THEN '1' ELSE 'many' END AS matches, count(*) AS customers
    FROM per_customer GROUP BY 1, 2
),
orphans AS (
    SELECT 'demographics' AS source, count(*) AS orphan_erp_rows
    FROM demo e WHERE NOT EXISTS (SELECT 1 FROM customer_keys c WHERE c.k = e.k)
    UNION ALL
    SELECT 'locations', count(*) FROM loc e WHERE NOT EXISTS (SELECT 1 FROM customer_keys c WHERE c.k = e.k)
)
SELECT c.source, c.matches, c.customers, o.orphan_erp_rows
FROM classes c JOIN orphans o USING (source)
