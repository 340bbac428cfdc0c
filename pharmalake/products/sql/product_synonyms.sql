SELECT *
FROM (
    SELECT name AS synonym, rxcui AS product_rxcui, 'RXNORM' AS source
    FROM concepts
    WHERE tty IN ('PSN', 'SY', 'TMSY', 'ET')
    UNION
    SELECT ndc_description, product_rxcui, 'NADAC' FROM nadac JOIN ndc_to_product USING (ndc)
    UNION
    SELECT fda_description, product_rxcui, 'FDA'
    FROM listed_packages
    JOIN ndc_to_product ON ndc = ndc11
    WHERE listing = 'finished'
)
WHERE product_rxcui IN (SELECT rxcui FROM concepts WHERE prescribable AND tty IN ('SCD', 'GPCK', 'SBD', 'BPCK'))
