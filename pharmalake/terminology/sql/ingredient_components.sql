SELECT DISTINCT i.rxcui AS ingredient_rxcui, i.name AS ingredient_name, i.tty AS ingredient_tty,
       coalesce(c.rxcui, i.rxcui) AS ingredient_component_rxcui, coalesce(c.name, i.name) AS ingredient_component_name,
       coalesce(c.tty, i.tty) AS ingredient_component_tty,
       coalesce(c.active, i.active) AS active, coalesce(c.prescribable, i.prescribable) AS prescribable
FROM concepts i
LEFT JOIN related_concepts c ON c.source = i.rxcui AND c.rela = 'has_part' AND c.tty = 'IN'
WHERE i.tty IN ('IN', 'MIN')
