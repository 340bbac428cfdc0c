WITH described AS (
    SELECT DISTINCT ndc11_of(ndcpackagecode) AS ndc11, packagedescription AS text
    FROM ndc_package
    WHERE packagedescription <> ''
), cut AS (
    SELECT *, string_split(array_to_string(
        [if(text[n] = '/' AND NOT contains(text[:n], '*'), '|', text[n]) FOR n IN generate_series(1, len(text))], ''
    ), '|') AS pieces
    FROM described
), levels AS (
    SELECT ndc11, text, generate_subscripts(pieces, 1)::INT AS component_line, trim(unnest(pieces), ' ') AS level
    FROM cut
), sides AS (
    SELECT *,
           regexp_extract(trim(regexp_extract(level, '(?s)(.*) in ', 1), ' '), '(?s)^(.*?) (.*)', ['n', 'unit']) AS i,
           regexp_extract(trim(regexp_extract(level, ' in ([^(]*)', 1), ' '), '(?s)^(.*?) (.*)', ['n', 'unit']) AS o,
           trim(nullif(regexp_extract(level, '(?s)\((.*)\)', 1), ''), ' ') AS outer_ndc
    FROM levels
), amounts AS (
    SELECT ndc11, text AS packagedescription, component_line, level AS component_text,
           number_text(i.n)::DOUBLE AS inner_value, nullif(i.unit, '') AS inner_unit,
           number_text(o.n)::DOUBLE AS outer_value, nullif(o.unit, '') AS outer_unit,
           outer_ndc, ndc11_of(outer_ndc) AS outer_ndc11
    FROM sides
)
SELECT *, product(inner_value * outer_value) FILTER (inner_value * outer_value > 0 AND ndc11 IS NOT NULL)
              OVER (PARTITION BY ndc11, packagedescription) AS total_product
FROM amounts
