WITH RECURSIVE includes AS (
    SELECT body ->> 'id' AS oid, body ->> 'name' AS value_set_name, body ->> 'status' AS status,
           body ->> 'version' AS version, body ->> '$.meta.lastUpdated' AS last_updated,
           unnest(json_extract(body, '$.compose.include[*]')) AS part
    FROM json_answers
    WHERE source = 'value_set'
), pointers AS (
    SELECT DISTINCT oid, string_split(unnest(json_extract_string(part, '$.valueSet[*]')), '/')[-1] AS member
    FROM includes
), walks AS (
    SELECT unnest(regexp_extract_all(response, 'DescribedValueSet ID="([^"]*)"', 1)) AS oid, []::VARCHAR[] AS above
    FROM xml_answers
    WHERE source = 'value_set_search'
    UNION
    SELECT p.member, list_append(w.above, w.oid)
    FROM walks w
    JOIN pointers p ON p.oid = w.oid
    WHERE NOT list_contains(w.above, w.oid)
), reached AS (
    SELECT oid, above[-1] AS parent_oid, len(above)::INT AS depth
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY len(above), above[-1]) = 1
), codes AS (
    SELECT *, unnest(json_extract(part, '$.concept[*]')) AS concept, part ->> 'system' AS uri
    FROM includes
    JOIN reached USING (oid)
), named AS (
    SELECT value_set_name, concept ->> 'code' AS code, concept ->> 'display' AS display,
           coalesce((SELECT min(f[2]) FROM records WHERE dataset = 'system_names' AND f[1] = uri), 'Unknown System')
               AS system,
           status, version, last_updated, oid, parent_oid, depth
    FROM codes
)
SELECT *
FROM named
QUALIFY row_number() OVER (
    PARTITION BY value_set_name, code, display ORDER BY depth, oid, system, status, version, last_updated
) = 1
