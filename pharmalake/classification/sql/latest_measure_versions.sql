WITH tags AS (
    SELECT unnest(regexp_extract_all(response, '<value>([^<]+)</value>', 1)) AS tag
    FROM xml_answers
    WHERE source = 'measure_tags'
), latest AS (
    SELECT regexp_replace(tag, '\PL', '', 'g') AS measure_id, max(regexp_replace(tag, '\D', '', 'g')) AS version
    FROM tags
    GROUP BY 1
)
SELECT *, measure_id || 'v' || version AS latest_tag FROM latest
