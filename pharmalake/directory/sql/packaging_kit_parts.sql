WITH parts AS (
    SELECT ndc11, packagedescription, component_line,
           generate_subscripts(string_split(component_text, '*'), 1)::INT AS part_line,
           trim(unnest(string_split(component_text, '*')), ' ') AS part_text
    FROM packaging_components
    WHERE contains(component_text, '*')
)
SELECT *, generate_subscripts(string_split(part_text, '/'), 1)::INT AS subpart_line,
       trim(unnest(string_split(part_text, '/')), ' ') AS subpart_text
FROM parts
WHERE contains(part_text, '/')
UNION ALL
SELECT *, NULL, NULL FROM parts WHERE NOT contains(part_text, '/')
