-- The components of each clinical product, with the names of their forms and ingredient.
SELECT DISTINCT p.*, c.component_rxcui, c.component_name, f.name AS dose_form_name, i.rxcui AS ingredient_rxcui,
       i.name AS ingredient_name, i.tty AS ingredient_tty, d.name AS ingredient_dose_form_name
FROM clinical_products p
LEFT JOIN clinical_product_components c ON c.clinical_product_rxcui = p.clinical_product_rxcui
LEFT JOIN concepts f ON f.rxcui = c.dose_form_rxcui AND f.tty = 'DF'
LEFT JOIN concepts i ON i.rxcui = c.ingredient_rxcui AND i.tty IN ('IN', 'MIN')
LEFT JOIN concepts d ON d.rxcui = c.ingredient_dose_form_rxcui AND d.tty IN ('SCDF', 'SBDF')
