SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date, end_date, end_date IS NULL AS is_current
FROM (
    SELECT *, CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
                                            ORDER BY prd_start_dt NULLS FIRST, prd_id) AS DATE) - 1 AS end_date
    FROM crm_prd_info
) versions
