SELECT DISTINCT clinical_product_rxcui, clinical_product_name, clinical_product_tty, active, prescribable,
       component_rxcui, component_name, dose_form_name,
       ingredient_rxcui, ingredient_name, ingredient_component_rxcui, ingredient_component_name
FROM clinical_product_strengths
