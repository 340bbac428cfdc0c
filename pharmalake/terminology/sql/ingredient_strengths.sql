SELECT DISTINCT c.rxcui, c.name, nv.atv AS numerator_value, nu.atv AS numerator_unit,
       dv.atv AS denominator_value, du.atv AS denominator_unit, s.atv AS strength_text, c.active, c.prescribable
FROM concepts c
LEFT JOIN rxnsat nv ON nv.rxcui = c.rxcui AND nv.atn = 'RXN_BOSS_STRENGTH_NUM_VALUE'
LEFT JOIN rxnsat nu ON nu.rxcui = c.rxcui AND nu.atn = 'RXN_BOSS_STRENGTH_NUM_UNIT'
LEFT JOIN rxnsat dv ON dv.rxcui = c.rxcui AND dv.atn = 'RXN_BOSS_STRENGTH_DENOM_VALUE'
LEFT JOIN rxnsat du ON du.rxcui = c.rxcui AND du.atn = 'RXN_BOSS_STRENGTH_DENOM_UNIT'
LEFT JOIN rxnsat s ON s.rxcui = c.rxcui AND s.atn = 'RXN_STRENGTH'
WHERE c.tty = 'SCDC'
