WITH relations AS (
    SELECT DISTINCT rela, sab, rxcui2, rxcui1 FROM rxnrel
), tested AS (
    SELECT 'concept_catalog.rxcui' AS subject, rxcui AS value FROM concept_catalog
    UNION ALL SELECT 'prescribable_names.rxcui', rxcui FROM concepts WHERE tty = 'PSN'
    UNION ALL SELECT 'latest_prices.ndc', ndc FROM latest_prices
    UNION ALL SELECT 'ndc_descriptions.ndc', ndc FROM ndc_descriptions
    UNION ALL SELECT 'product_sheet.product_rxcui', product_rxcui FROM product_sheet
    UNION ALL SELECT 'product_atc_classes.rxcui', rxcui FROM product_atc_classes
    UNION ALL SELECT 'price_history.nadac_per_unit', NULL FROM price_history WHERE nadac_per_unit IS NULL
    UNION ALL SELECT 'price_history.pricing_unit', NULL FROM price_history WHERE pricing_unit IS NULL
    UNION ALL SELECT 'brand_product_components.clinical_component_rxcui', NULL
              FROM brand_product_components WHERE clinical_component_rxcui IS NULL
    UNION ALL SELECT 'brand_ingredients.rxcui', rxcui FROM brand_ingredients
    UNION ALL SELECT 'ingredient_strengths.rxcui', rxcui FROM ingredient_strengths
    UNION ALL SELECT 'available_strengths.rxcui', NULL
              FROM rxnsat WHERE sab = 'RXNORM' AND atn = 'RXN_AVAILABLE_STRENGTH' AND rxcui IS NULL GROUP BY atv
    UNION ALL SELECT 'dose_form_groups.dose_form_group_rxcui', NULL
              FROM concepts LEFT JOIN relations ON rxcui2 = rxcui AND rela = 'isa' AND relations.sab = 'RXNORM'
              WHERE tty = 'DF' AND rxcui1 IS NULL
    UNION ALL SELECT 'component_strengths.component_rxcui', NULL
              FROM concepts s
              JOIN relations part ON part.rxcui2 = s.rxcui AND part.rela = 'constitutes' AND part.rxcui1 IS NULL
              JOIN relations made ON made.rxcui2 = s.rxcui AND made.rela = 'has_ingredient'
              LEFT JOIN (relations exact JOIN concepts p ON p.rxcui = exact.rxcui2 AND p.tty = 'PIN')
                  ON exact.rxcui1 = s.rxcui AND exact.rela = 'precise_ingredient_of'
              WHERE s.tty = 'SCDC' AND made.rxcui1 IN (SELECT rxcui FROM concepts WHERE tty = 'IN')
    UNION ALL SELECT 'hospital_profiles.cms_id', NULL FROM hospital_profiles WHERE cms_id IS NULL
)
SELECT subject, if(value IS NULL, 'not_null', 'unique') AS test, value, count(*) AS row_count
FROM tested
GROUP BY ALL
HAVING value IS NULL OR row_count > 1
UNION ALL
SELECT 'hospital_profiles.ownership_code', 'accepted_values', ownership_code, count(*)
FROM hospital_profiles
WHERE ownership_code NOT IN (SELECT range::VARCHAR FROM range(1, 14))
GROUP BY ALL
