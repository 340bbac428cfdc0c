SELECT ndc11, packagedescription, first(outer_unit ORDER BY component_line) AS outermost_unit,
       max(total_product) AS total_product,
       last(if(contains(inner_unit, 'KIT '), 'KIT', inner_unit) ORDER BY component_line) AS innermost_unit
FROM packaging_components
WHERE ndc11 IS NOT NULL
GROUP BY 1, 2
