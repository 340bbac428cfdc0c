WITH held AS (
    SELECT s.*, i.rxcui AS of_ingredient, r.rxcui1 AS in_component
    FROM ingredient_strengths s
    JOIN related_concepts i ON i.source = s.rxcui AND i.rela = 'has_ingredient' AND i.tty = 'IN'
    JOIN rxnrel r ON r.rxcui2 = s.rxcui AND r.rela = 'constitutes'
), precise AS (
    SELECT c.rxcui, c.name, r.rxcui1 AS strength
    FROM concepts c
    JOIN rxnrel r ON r.rxcui2 = c.rxcui AND r.rela = 'precise_ingredient_of'
    WHERE c.tty = 'PIN'
)
SELECT DISTINCT p.*, c.component_rxcui, c.component_name, f.name AS dose_form_name,
       i.ingredient_rxcui, i.ingredient_name, i.ingredient_component_rxcui, i.ingredient_component_name,
       s.rxcui AS strength_rxcui, s.name AS strength_name,
       s.numerator_value, s.numerator_unit, s.denominator_value, s.denominator_unit, s.strength_text,
       precise.rxcui AS precise_ingredient_rxcui, precise.name AS precise_ingredient_name
FROM clinical_products p
LEFT JOIN clinical_product_components c ON c.clinical_product_rxcui = p.clinical_product_rxcui
LEFT JOIN concepts f ON f.rxcui = c.dose_form_rxcui AND f.tty = 'DF'
LEFT JOIN ingredient_components i ON i.ingredient_rxcui = c.ingredient_rxcui
LEFT JOIN held s ON s.of_ingredient = i.ingredient_component_rxcui AND s.in_component = c.component_rxcui
LEFT JOIN precise ON precise.strength = s.rxcui
