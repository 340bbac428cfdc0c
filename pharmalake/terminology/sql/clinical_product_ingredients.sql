WITH ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY component_rxcui, component_name, dose_form_name, ingredient_rxcui, ingredient_name,
                 ingredient_tty, ingredient_dose_form_name
    ) AS n
    FROM component_items
)
SELECT clinical_product_rxcui, clinical_product_name, clinical_product_tty, active, prescribable,
       string_agg(component_rxcui, ' | ' ORDER BY n) AS component_rxcui,
       string_agg(component_name, ' | ' ORDER BY n) AS component_name,
       string_agg(dose_form_name, ' | ' ORDER BY n) AS dose_form_name,
       string_agg(ingredient_rxcui, ' | ' ORDER BY n) AS ingredient_rxcui,
       string_agg(ingredient_name, ' | ' ORDER BY n) AS ingredient_name,
       string_agg(ingredient_tty, ' | ' ORDER BY n) AS ingredient_tty,
       string_agg(ingredient_dose_form_name, ' | ' ORDER BY n) AS ingredient_dose_form_name
FROM ordered
GROUP BY 1, 2, 3, 4, 5
