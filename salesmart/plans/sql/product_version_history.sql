-- uses: silver_products
WITH versions AS (
    SELECT s.prd_id, s.prd_key, s.prd_cost, s.prd_start_dt, s.prd_end_dt,
           r.prd_start_dt AS raw_start, r.prd_end_dt < r.prd_start_dt AS bad_end,
           upper(rtrim(s.prd_key, ' ')) AS grp
    FROM silver_products s JOIN crm_prd_info r ON s.prd_id = r.prd_id
),
ordered AS (
    SELECT *, lag(prd_cost) OVER (PARTITION BY grp ORDER BY raw_start NULLS FIRST, prd_id) AS prev_cost
    FROM versions
)
SELECT min(prd_key) AS prd_key,
       count(*) AS versions,
       min(prd_start_dt) AS first_start,
       max(prd_start_dt) FILTER (WHERE prd_end_dt IS NULL) AS current_start,
       count(*) FILTER (WHERE prev_cost IS NOT NULL AND prev_cost <> prd_cost) AS cost_changes,
       count(*) FILTER (WHERE bad_end) AS bad_source_ends
FROM ordered
GROUP BY grp
