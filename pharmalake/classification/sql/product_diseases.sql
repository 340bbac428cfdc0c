WITH ingredients AS (
    SELECT COLUMNS('^clinical_product_'), ingredient_component_rxcui AS rxcui, 'IN' AS tty
    FROM clinical_product_strengths
    UNION ALL
    SELECT COLUMNS('^clinical_product_'), precise_ingredient_rxcui, 'PIN' FROM clinical_product_strengths
    UNION ALL
    SELECT COLUMNS('^clinical_product_'), ingredient_rxcui, 'MIN'
    FROM clinical_product_ingredients
    WHERE ingredient_tty = 'MIN'
)
SELECT DISTINCT i.* EXCLUDE (rxcui, tty), d.*
FROM ingredients i
JOIN ingredient_diseases d ON d.via_ingredient_rxcui = i.rxcui AND d.via_ingredient_tty = i.tty
