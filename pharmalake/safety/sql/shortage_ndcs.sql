WITH details AS (
    SELECT DISTINCT ON (detail_url) id, items FROM shortage_pages
), listed AS (
    SELECT id, 'affected' AS ndc_type, unnest(items['Products']) AS item FROM details
    UNION ALL
    SELECT id, 'available', unnest(items['Available']) FROM details
), cut AS (
    SELECT *, regexp_replace(item, '(\([^)]*),([^)]*\))', '\1\2', 'g') AS text, string_split(text, ',') AS pieces
    FROM listed
    WHERE contains(item, ',')
)
SELECT id, pieces[1] AS product, coalesce(pieces[2], '') AS manufacturer,
       coalesce(array_to_string(pieces[3:-2], ','), '') AS description,
       nullif(replace(regexp_extract(text, '\d{5}-\d{4}-\d{2}'), '-', ''), '') AS ndc_11, ndc_type
FROM cut
