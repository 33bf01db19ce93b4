-- uses: silver_products, silver_categories
dim_products AS (
    SELECT CAST(row_number() OVER (
               ORDER BY start_date NULLS FIRST, upper(rtrim(product_number, ' ')) NULLS FIRST,
                        product_id NULLS FIRST, product_number NULLS FIRST, product_name NULLS FIRST,
                        category_id NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST,
                        maintenance NULLS FIRST, product_cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT)
               AS product_key,
           *
    FROM (
        SELECT p.prd_id AS product_id,
               p.prd_key AS product_number,
               p.prd_nm AS product_name,
               p.cat_id AS category_id,
               c.cat AS category,
               c.subcat AS sub_category,
               c.maintenance,
               p.prd_cost AS product_cost,
               p.prd_line AS product_line,
               p.prd_start_dt AS start_date
        FROM silver_products p
        LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
        WHERE p.prd_end_dt IS NULL
    ) current_products
)
