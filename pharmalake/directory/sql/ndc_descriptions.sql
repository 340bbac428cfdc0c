WITH in_terminology AS (
    SELECT DISTINCT ON (ndc) *
    FROM (
        SELECT 1 AS precedence, ndc, product_rxcui AS rxcui, product_name AS name, active, prescribable
        FROM ndc_to_product
        UNION ALL
        SELECT 2, h.ndc, h.rxcui, p.name, false, false
        FROM latest_historical_ndcs h
        LEFT JOIN concepts p ON p.rxcui = h.rxcui AND p.tty IN ('SCD', 'GPCK', 'SBD', 'BPCK')
    )
    WHERE ndc IS NOT NULL
    ORDER BY precedence, rxcui, name, active DESC, prescribable DESC
), in_directory AS (
    SELECT DISTINCT ON (ndc11) ndc11 AS ndc, fda_description
    FROM listed_packages
    WHERE ndc11 IS NOT NULL
    ORDER BY list_position(['finished', 'excluded', 'unfinished'], listing), fda_description
)
SELECT ndc, rxcui, name AS rxnorm_description, fda_description, active, prescribable
FROM in_terminology
FULL JOIN in_directory USING (ndc)
