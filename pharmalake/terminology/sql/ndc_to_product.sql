SELECT DISTINCT a.atv AS ndc, p.rxcui AS product_rxcui, p.name AS product_name, p.tty AS product_tty,
       if(p.tty IN ('SCD', 'GPCK'), p.rxcui, g.rxcui) AS clinical_product_rxcui,
       if(p.tty IN ('SCD', 'GPCK'), p.name, g.name) AS clinical_product_name,
       if(p.tty IN ('SCD', 'GPCK'), p.tty, g.tty) AS clinical_product_tty,
       coalesce(a.suppress = 'N', false) AS active, coalesce(a.cvf = '4096', false) AS prescribable
FROM open_ndc_attributes a
JOIN concepts p ON p.rxaui = a.rxaui AND p.tty IN ('SCD', 'GPCK', 'SBD', 'BPCK')
LEFT JOIN related_concepts g ON g.source = p.rxcui AND g.rela = 'tradename_of' AND g.tty IN ('SCD', 'GPCK')
