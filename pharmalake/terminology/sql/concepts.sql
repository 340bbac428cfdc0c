SELECT rxcui, rxaui, str AS name, tty,
       coalesce(suppress = 'N', false) AS active, coalesce(cvf = '4096', false) AS prescribable
FROM rxnconso
WHERE sab = 'RXNORM'
