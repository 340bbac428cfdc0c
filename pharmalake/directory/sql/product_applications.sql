SELECT DISTINCT n.product_rxcui, n.product_name, k.applicationnumber, k.ndc11 AS ndc
FROM listed_packages k
LEFT JOIN ndc_to_product n ON n.ndc = k.ndc11
WHERE k.listing = 'finished' AND (starts_with(k.applicationnumber, 'ANDA') OR starts_with(k.applicationnumber, 'NDA'))
