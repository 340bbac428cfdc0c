SELECT DISTINCT b.rxcui, b.name, b.active, b.prescribable,
       coalesce(
           (SELECT min(m.rxcui)
            FROM rxnrel x
            JOIN rxnrel y ON y.rxcui2 = x.rxcui1 AND y.rela = 'tradename_of'
            JOIN related_concepts m ON m.source = y.rxcui1 AND m.rela = 'has_ingredients' AND m.tty = 'MIN'
            WHERE x.rxcui2 = b.rxcui AND x.rela = 'ingredient_of'),
           (SELECT min(i.rxcui)
            FROM related_concepts i
            WHERE i.source = b.rxcui AND i.rela = 'tradename_of' AND i.tty = 'IN')
       ) AS ingredient_rxcui
FROM related_concepts b
JOIN concepts drug ON drug.rxcui = b.source AND drug.tty = 'SBD'
WHERE b.tty = 'BN' AND b.rela = 'has_ingredient'
