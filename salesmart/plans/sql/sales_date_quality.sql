WITH d AS (
    SELECT *,
           CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                THEN CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS o,
           CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
                THEN CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS s,
           CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
                THEN CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS u
    FROM crm_sales_details
)
SELECT 'sls_order_dt' AS column_name,
       count(*) FILTER (WHERE sls_order_dt IS NULL) AS nulls,
       count(*) FILTER (WHERE sls_order_dt <= 0) AS not_positive,
       count(*) FILTER (WHERE sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) <> 8) AS wrong_length,
       count(o) AS usable,
       CAST(0 AS BIGINT) AS before_order
FROM d
UNION ALL
SELECT 'sls_ship_dt', count(*) FILTER (WHERE sls_ship_dt IS NULL), count(*) FILTER (WHERE sls_ship_dt <= 0),
       count(*) FILTER (WHERE sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) <> 8),
       count(s), count(*) FILTER (WHERE s < o)
FROM d
UNION ALL
SELECT 'sls_due_dt', count(*) FILTER (WHERE sls_due_dt IS NULL), count(*) FILTER (WHERE sls_due_dt <= 0),
       count(*) FILTER (WHERE sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) <> 8),
       count(u), count(*) FILTER (WHERE u < o)
FROM d
