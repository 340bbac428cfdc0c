WITH lists AS (
    SELECT DISTINCT listing, productid, string_split(substancename, '; ') AS names,
           string_split(active_numerator_strength, '; ') AS strengths, string_split(active_ingred_unit, '; ') AS units
    FROM ndc_product
    WHERE substancename <> '' AND active_numerator_strength <> '' AND active_ingred_unit <> ''
)
SELECT listing, productid, n::INT AS substance_line, names[n] AS substancename,
       strengths[n] AS active_numerator_strength, units[n] AS active_ingred_unit
FROM (SELECT *, unnest(generate_series(1, least(len(names), len(strengths), len(units)))) AS n FROM lists)
