WITH uses AS (
    SELECT *, CASE WHEN ndc9 IN (SELECT ndc9 FROM recall_ndcs) THEN ndc9 END AS recalled
    FROM label_product_substances
    WHERE role = 'inactive_ingredient'
)
SELECT substance_rxcui, min(substance_name) AS substance_name, count(DISTINCT ndc9) AS products,
       count(DISTINCT recalled) AS recalled_products, recalled_products / products AS recall_rate,
       recall_rate / (SELECT nullif(count(DISTINCT recalled), 0) / count(DISTINCT ndc9) FROM uses) AS relative_rate
FROM uses
GROUP BY substance_rxcui
