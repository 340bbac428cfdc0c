SELECT DISTINCT p.* EXCLUDE (ingredient_tty, ingredient_dose_form_name),
       CASE WHEN n.product_tty IN ('SBD', 'BPCK') THEN n.product_rxcui END AS brand_product_rxcui, n.ndc
FROM component_items p
LEFT JOIN ndc_to_product n ON n.clinical_product_rxcui = p.clinical_product_rxcui
