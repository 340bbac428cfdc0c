SELECT DISTINCT n.ndc AS ndc11, n.ndc[:9] AS ndc9, n.product_rxcui, n.product_name,
       n.clinical_product_rxcui, n.clinical_product_name,
       i.ingredient_rxcui AS active_ingredient_rxcui, i.ingredient_name AS active_ingredient_name,
       coalesce(k.applicationnumber, j.app_num) AS application_number, k.labelername AS labeler, r.recall_number,
       s.substance_unii AS inactive_ingredient_unii, s.substance_rxcui AS inactive_ingredient_rxcui,
       s.substance_name AS inactive_ingredient_name
FROM ndc_to_product n
LEFT JOIN clinical_product_ingredients i ON i.clinical_product_rxcui = n.clinical_product_rxcui
LEFT JOIN listed_packages k ON k.ndc11 = n.ndc AND k.listing = 'finished'
LEFT JOIN recall_ndcs r ON r.ndc9 = n.ndc[:9]
LEFT JOIN recall_ndcs j ON j.ndc11 = r.ndc11 AND j.origin = 'json'
LEFT JOIN label_product_substances s ON s.ndc9 = n.ndc[:9] AND s.role = 'inactive_ingredient'
