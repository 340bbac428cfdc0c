SELECT sab, count(*) AS code_rows, count(*) - count(ndc11) AS unconvertible_rows,
       count(DISTINCT ndc11) AS packages, count(DISTINCT ndc11[:9]) AS products, count(DISTINCT rxcui) AS concepts
FROM (SELECT sab, rxcui, ndc11_of(atv) AS ndc11 FROM rxnsat WHERE atn = 'NDC')
GROUP BY ROLLUP (sab)
