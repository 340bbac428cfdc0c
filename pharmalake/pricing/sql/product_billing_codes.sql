SELECT DISTINCT c.rxcui, a.atv AS hcpcs_code, c.tty, c.str AS drug_name
FROM rxnsat a
JOIN rxnconso c ON c.rxcui = a.rxcui AND c.tty IN ('SCD', 'SBD', 'GPCK', 'BPCK')
WHERE a.atn = 'DHJC' AND starts_with(a.atv, 'J')
