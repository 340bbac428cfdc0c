WITH parts AS (
    SELECT p.rxcui AS brand_product_rxcui, coalesce(c.rxcui, p.rxcui) AS component_rxcui,
           coalesce(c.name, p.name) AS component_name, coalesce(c.tty, p.tty) AS component_tty,
           coalesce(c.active, p.active) AS active, coalesce(c.prescribable, p.prescribable) AS prescribable
    FROM concepts p
    LEFT JOIN related_concepts c ON c.source = p.rxcui AND c.rela = 'contains' AND c.tty IN ('SBD', 'SCD')
    WHERE p.tty IN ('SBD', 'BPCK')
)
SELECT DISTINCT brand_product_rxcui, component_rxcui, component_name, component_tty,
       CASE WHEN component_tty = 'SCD' THEN component_rxcui ELSE t.rxcui1 END AS clinical_component_rxcui,
       b.rxcui1 AS brand_rxcui, active, prescribable
FROM parts
LEFT JOIN rxnrel t ON t.rxcui2 = component_rxcui AND t.rela = 'tradename_of'
LEFT JOIN rxnrel b ON b.rxcui2 = component_rxcui AND b.rela = 'has_ingredient'
