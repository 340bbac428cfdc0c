WITH reports AS (
    SELECT recall_number, regexp_replace(product_description, '\pL', 'x', 'g') AS text,
           CASE WHEN json_valid(openfda) THEN openfda END AS listed
    FROM recall_reports
), found AS (
    SELECT recall_number, 'text' AS origin,
           unnest(regexp_extract_all(text, '\b(\d{11}|\d{1,5}-\d{1,4}-\d{1,2})\b')) AS code, NULL AS app_num
    FROM reports
    UNION ALL
    SELECT recall_number, 'json', code, unnest(json_extract_string(listed, '$.application_number[*]'))
    FROM (SELECT *, unnest(json_extract_string(listed, '$.package_ndc[*]')) AS code FROM reports)
)
SELECT recall_number, origin, ndc11_of(code) AS ndc11, ndc11[:9] AS ndc9, app_num
FROM found
WHERE ndc11 IS NOT NULL
