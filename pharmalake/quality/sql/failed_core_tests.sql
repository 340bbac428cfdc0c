WITH key_values AS (
    SELECT listing || '.ndc11' AS subject, ndc11_of(ndcpackagecode) AS value FROM ndc_package
    UNION ALL
    SELECT 'recall_reports.recall_number', recall_number FROM recall_reports
    UNION ALL
    SELECT 'ndc_to_product.ndc', ndc FROM ndc_to_product
), failing AS (
    SELECT subject, 'not_null' AS test, value FROM key_values WHERE value IS NULL
    UNION ALL
    SELECT subject, 'unique', value
    FROM key_values
    WHERE value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY subject, value) > 1
    UNION ALL
    SELECT 'ingredient_components.ingredient_component_tty', 'accepted_values', ingredient_component_tty
    FROM ingredient_components
    WHERE ingredient_component_tty <> 'IN'
    UNION ALL
    SELECT 'hcris_rpt.rpt_stus_cd', 'accepted_values', f[5]
    FROM records
    WHERE dataset = 'hcris_rpt' AND f[5] NOT IN ('1', '2', '3', '4', '5')
    UNION ALL
    SELECT dataset || '.340b_id', 'relationships', f[1]
    FROM records child
    WHERE dataset IN ('shipping_addresses', 'contract_pharmacies') AND f[1] IS NOT NULL
        AND NOT EXISTS (FROM records e WHERE e.dataset = 'covered_entities' AND e.f[1] = child.f[1])
)
SELECT subject, test, value, count(*) AS row_count FROM failing GROUP BY ALL
