-- Every unmapped description with every product name that is similar enough, by comparing all pairs.
WITH unmapped AS (
    SELECT DISTINCT fda_description,
           list_sort(list_distinct([lower(w) FOR w IN regexp_extract_all(fda_description, '[A-Za-z0-9]+')])) AS a
    FROM ndc_descriptions
    WHERE rxcui IS NULL
), named AS (
    SELECT rxcui, name, list_distinct([lower(w) FOR w IN regexp_extract_all(name, '[A-Za-z0-9]+')]) AS b
    FROM concepts
    WHERE tty IN ('SCD', 'GPCK', 'SBD', 'BPCK')
)
SELECT fda_description, rxcui AS product_rxcui, name AS product_name,
       len(list_intersect(a, b)) / greatest(len(list_distinct(a || b)), 1) AS similarity
FROM unmapped, named
WHERE similarity >= 0.6
