SELECT DISTINCT c.rxcui, c.name, c.tty,
       CASE WHEN c.tty IN ('SCD', 'GPCK') THEN c.rxcui
            WHEN c.tty IN ('SBD', 'BPCK') THEN g.rxcui END AS clinical_product_rxcui,
       c.active, c.prescribable
FROM concepts c
LEFT JOIN related_concepts g ON g.source = c.rxcui AND g.rela = 'tradename_of' AND g.tty IN ('SCD', 'GPCK')
WHERE c.tty IN ('IN', 'MIN', 'PIN', 'BN', 'DF', 'DFG', 'SCDC', 'SCDF', 'SBDF', 'SCD', 'GPCK', 'SBD', 'BPCK')
