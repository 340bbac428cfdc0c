SELECT s.ndc9, s.ndc, s.product_rxcui, s.substance_unii, s.substance_rxcui, s.active, s.prescribable,
       r.unii AS fda_unii_code, r.display_name AS fda_unii_display_name, r.pubchem AS pubchem_id,
       array_to_string(list_sort(list(DISTINCT s.product_name)), ' | ') AS product_name,
       array_to_string(list_sort(list(DISTINCT s.substance_name)), ' | ') AS substance_name,
       max(CASE WHEN p.dataset IS NOT NULL THEN 1 END) AS preservative
FROM label_product_substances s
LEFT JOIN registered_substances by_concept ON by_concept.rxcui = s.substance_rxcui
LEFT JOIN registered_substances r ON r.unii = if(s.substance_unii = 'NOCODE', by_concept.unii, s.substance_unii)
LEFT JOIN records p ON p.dataset = 'preservative_list' AND p.f[1] = r.rn
WHERE s.role = 'inactive_ingredient'
GROUP BY ALL
