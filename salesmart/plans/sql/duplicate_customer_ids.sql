WITH with_id AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
distinct_rows AS (SELECT cst_id, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM with_id) d GROUP BY cst_id),
per_id AS (
    SELECT cst_id, count(*) AS records, count(cst_create_date) AS dated, max(cst_create_date) AS latest_date
    FROM with_id GROUP BY cst_id
)
SELECT p.cst_id, p.records, d.distinct_records, p.dated,
       CASE WHEN p.latest_date IS NULL THEN p.records
            ELSE (SELECT count(*) FROM with_id w WHERE w.cst_id = p.cst_id AND w.cst_create_date = p.latest_date)
       END AS newest_ties,
       p.latest_date
FROM per_id p JOIN distinct_rows d USING (cst_id)
WHERE p.records > 1
