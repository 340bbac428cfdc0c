WITH described AS (
    SELECT DISTINCT ndcpackagecode AS outer_ndc, packagedescription,
           regexp_extract_all(packagedescription, '\d+-\d+-\d+') AS codes
    FROM ndc_package
    WHERE listing = 'finished'
)
SELECT outer_ndc, ndc11_of(outer_ndc) AS outer_ndc11, packagedescription, ndc_line, ndc, ndc11_of(ndc) AS ndc11
FROM (SELECT *, generate_subscripts(codes, 1)::INT AS ndc_line, unnest(codes) AS ndc FROM described)
