SELECT DISTINCT m.rela_source, a.atv AS ndc, m.rxcui AS product_rxcui, m.name AS product_name, m.class_id, m.class_name
FROM rxnsat a
JOIN concepts c ON c.rxaui = a.rxaui
JOIN class_memberships m ON m.rxcui = a.rxcui AND m.rela_source IN ('ATCPROD', 'CDC', 'RXNORM', 'VA')
WHERE a.atn = 'NDC'
