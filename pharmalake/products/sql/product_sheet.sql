SELECT DISTINCT c.rxcui AS product_rxcui, c.name AS product_name, c.tty AS product_tty, n.name AS prescribable_name,
       if(c.tty IN ('SBD', 'BPCK'), 'brand', 'generic') AS brand_vs_generic,
       regexp_extract_all(c.name, '(?s)\[(.*)\]', 1)[1] AS brand_name,
       i.clinical_product_rxcui, i.clinical_product_name, i.clinical_product_tty,
       i.ingredient_name, i.dose_form_name, i.ingredient_dose_form_name, s.atv AS strength_name,
       c.active, c.prescribable
FROM concept_catalog c
LEFT JOIN clinical_product_ingredients i ON i.clinical_product_rxcui = c.clinical_product_rxcui
LEFT JOIN concepts n ON n.rxcui = c.rxcui AND n.tty = 'PSN'
LEFT JOIN rxnsat s ON s.rxcui = c.rxcui AND s.sab = 'RXNORM' AND s.atn = 'RXN_AVAILABLE_STRENGTH'
WHERE c.tty IN ('SCD', 'GPCK', 'SBD', 'BPCK')
