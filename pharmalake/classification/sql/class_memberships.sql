SELECT DISTINCT m ->> '$.minConcept.rxcui' AS rxcui,
       coalesce(m ->> '$.minConcept.name', '') AS name,
       coalesce(m ->> '$.minConcept.tty', '') AS tty,
       coalesce(m ->> '$.rela', '') AS rela,
       coalesce(m ->> '$.rxclassMinConceptItem.classId', '') AS class_id,
       coalesce(m ->> '$.rxclassMinConceptItem.className', '') AS class_name,
       coalesce(m ->> '$.rxclassMinConceptItem.classType', '') AS class_type,
       coalesce(m ->> '$.relaSource', '') AS rela_source
FROM (
    SELECT unnest(json_extract(body, '$.rxclassDrugInfoList.rxclassDrugInfo[*]')) AS m
    FROM json_answers
    WHERE source = 'rxclass'
)
