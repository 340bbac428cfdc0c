SELECT rxcui AS clinical_product_rxcui, name AS clinical_product_name, tty AS clinical_product_tty,
       active, prescribable
FROM concepts
WHERE tty IN ('SCD', 'GPCK')
