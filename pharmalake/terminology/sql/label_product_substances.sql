SELECT DISTINCT r.rela[5:] AS role,
       lpad(split_part(p.code, '-', 1), 5, '0') || lpad(split_part(p.code, '-', 2), 4, '0') AS ndc9,
       p.code AS ndc, p.rxcui AS product_rxcui, p.str AS product_name,
       s.code AS substance_unii, s.rxcui AS substance_rxcui, s.str AS substance_name,
       coalesce(p.suppress = 'N', false) AS active, coalesce(p.cvf = '4096', false) AS prescribable
FROM rxnrel r
JOIN rxnconso p ON p.rxaui = r.rxaui2 AND p.sab = 'MTHSPL' AND p.tty = 'DP'
JOIN rxnconso s ON s.rxaui = r.rxaui1 AND s.sab = 'MTHSPL' AND s.tty = 'SU'
WHERE r.rela IN ('has_active_ingredient', 'has_active_moiety', 'has_inactive_ingredient')
