SELECT DISTINCT c.tty AS product_tty, c.rxcui AS product_rxcui, c.name AS product_name,
       n.product_tty AS ndc_product_tty, n.product_rxcui AS ndc_product_rxcui, n.product_name AS ndc_product_name,
       n.ndc, k.product_startmarketingdate, k.package_startmarketingdate
FROM concept_catalog c
LEFT JOIN ndc_to_product n ON n.clinical_product_rxcui = c.clinical_product_rxcui
LEFT JOIN listed_packages k ON k.ndc11 = n.ndc AND k.listing = 'finished'
WHERE c.tty IN ('SBD', 'BPCK')
