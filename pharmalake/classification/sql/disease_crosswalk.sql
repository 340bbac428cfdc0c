WITH results AS (
    SELECT source, url, unnest(json_extract(body, '$.result[*]')) AS r FROM json_answers
), direct AS (
    SELECT nullif(regexp_extract(url, '/MSH/(D\d+)\?', 1), '') AS mesh_code, r ->> 'rootSource' AS root_source,
           r ->> 'ui' AS ui, r ->> 'name' AS name, (r ->> 'obsolete')::BOOLEAN AS obsolete
    FROM results
    WHERE source = 'crosswalk'
), mapped AS (
    SELECT regexp_extract(url, '/SNOMEDCT_US/(\d+)/', 1) AS snomed,
           regexp_extract(r ->> 'relatedId', '/ICD10/([^/]+)', 1) AS icd, coalesce(r ->> 'relatedIdName', '') AS name
    FROM results
    WHERE source = 'relations' AND (r ->> 'additionalRelationLabel') = 'mapped_to'
)
SELECT *, false AS derived FROM direct
UNION
SELECT d.mesh_code, 'ICD10CM', m.icd, min(m.name), false, true
FROM direct d
JOIN mapped m ON m.snomed = d.ui AND m.snomed <> '' AND m.icd <> ''
WHERE d.root_source = 'SNOMEDCT_US'
GROUP BY d.mesh_code, m.icd
