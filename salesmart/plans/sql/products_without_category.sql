-- uses: silver_products
WITH current_ids AS (
    SELECT cat_id, count(*) AS products FROM silver_products WHERE prd_end_dt IS NULL GROUP BY cat_id
),
matched AS (
    SELECT c.cat_id, c.products,
           (SELECT count(*) FROM erp_px_cat_g1v2 e WHERE upper(rtrim(e.id, ' ')) = upper(rtrim(c.cat_id, ' ')))
               AS category_rows
    FROM current_ids c
)
SELECT cat_id, category_rows, products, products * greatest(category_rows, 1) AS dimension_rows
FROM matched
WHERE category_rows = 0 OR category_rows > 1
