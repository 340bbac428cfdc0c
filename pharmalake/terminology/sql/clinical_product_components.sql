WITH parts AS (
    SELECT p.rxcui AS clinical_product_rxcui, coalesce(c.rxcui, p.rxcui) AS component_rxcui,
           coalesce(c.name, p.name) AS component_name, coalesce(c.tty, p.tty) AS component_tty,
           coalesce(c.active, p.active) AS active, coalesce(c.prescribable, p.prescribable) AS prescribable
    FROM concepts p
    LEFT JOIN related_concepts c ON c.source = p.rxcui AND c.rela = 'contains' AND c.tty = 'SCD'
    WHERE p.tty IN ('SCD', 'GPCK')
)
SELECT DISTINCT parts.*,
       CASE WHEN component_tty = 'SCD' THEN coalesce(
           (SELECT min(m.rxcui)
            FROM related_concepts m
            WHERE m.source = component_rxcui AND m.rela = 'has_ingredients' AND m.tty = 'MIN'),
           (SELECT min(i.rxcui)
            FROM rxnrel x
            JOIN rxnconso known ON known.rxcui = x.rxcui1
            JOIN related_concepts i ON i.source = x.rxcui1 AND i.rela = 'has_ingredient' AND i.tty = 'IN'
            WHERE x.rxcui2 = component_rxcui AND x.rela = 'consists_of')
       ) END AS ingredient_rxcui,
       d.rxcui1 AS dose_form_rxcui, f.rxcui AS ingredient_dose_form_rxcui
FROM parts
LEFT JOIN rxnrel d ON d.rxcui2 = component_rxcui AND d.rela = 'has_dose_form' AND d.sab = 'RXNORM'
JOIN related_concepts f
    ON f.source = component_rxcui AND f.rela = 'isa' AND f.sab = 'RXNORM' AND f.tty IN ('SCDF', 'SBDF')
