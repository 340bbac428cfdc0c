WITH counted AS (
    SELECT ndc9, ndc, product_rxcui, product_name,
           nullif(count(*) FILTER (substance_unii IN (SELECT unii FROM registered_substances WHERE is_gluten)), 0)
               AS gluten_count,
           nullif(count(*) FILTER (substance_unii IN (SELECT unii FROM registered_substances WHERE is_dye)), 0)
               AS dye_count
    FROM label_product_substances
    WHERE role = 'inactive_ingredient'
    GROUP BY 1, 2, 3, 4
)
SELECT DISTINCT a.ndc11, ndc9, ndc, product_rxcui, product_name,
       gluten_count > 0 AS has_gluten, gluten_count, dye_count > 0 AS has_dye, dye_count
FROM counted
LEFT JOIN all_source_ndc_products a ON a.ndc11[:9] = ndc9
