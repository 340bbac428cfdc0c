-- Every relation with the concept that it leads to.
SELECT r.rxcui2 AS source, r.rela, r.sab, c.*
FROM rxnrel r
JOIN concepts c ON c.rxcui = r.rxcui1
