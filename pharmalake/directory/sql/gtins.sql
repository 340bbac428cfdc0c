WITH codes AS (
    SELECT DISTINCT ndcpackagecode AS ndc, '003' || replace(ndcpackagecode, '-', '') AS body
    FROM ndc_package
    WHERE listing = 'finished' AND ndcpackagecode IS NOT NULL
), checked AS (
    SELECT *, CASE WHEN regexp_full_match(body, '\d{13}') THEN body || (
        (1000 - list_sum([(ascii(body[n]) - 48) * if(n % 2 = 1, 3, 1) FOR n IN generate_series(1, 13)])) % 10
    ) END AS gtin14
    FROM codes
)
SELECT ndc, ndc11_of(ndc) AS ndc11, body[4:] AS ndc10, gtin14, right(gtin14, 12) AS gtin12,
       '03' || split_part(ndc, '-', 1) AS gs1_company_prefix
FROM checked
