WITH pieces AS (
    SELECT *, unnest(string_split(pharm_classes, ',')) AS piece
    FROM (SELECT DISTINCT listing, productid, pharm_classes FROM ndc_product)
    WHERE listing IN ('finished', 'excluded') AND pharm_classes <> ''
)
SELECT listing, productid,
       row_number() OVER (PARTITION BY listing, productid, pharm_classes ORDER BY piece DESC)::INT AS class_line,
       trim(left(piece, strpos(piece, '[') - 1), ' ') AS class_name,
       nullif(regexp_extract(piece, '(?s)\[(.*)\]', 1), '') AS class_type
FROM pieces
