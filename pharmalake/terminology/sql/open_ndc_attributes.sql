SELECT *
FROM rxnsat
WHERE atn = 'NDC' AND sab IN ('ATC', 'CVX', 'DRUGBANK', 'MSH', 'MTHCMSFRF', 'MTHSPL', 'RXNORM', 'USP', 'VANDF')
