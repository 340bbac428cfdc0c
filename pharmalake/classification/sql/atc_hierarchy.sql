WITH classes AS (
    SELECT c.code, c.str, c.rxcui, c.tty, a.atv AS level
    FROM rxnconso c
    JOIN rxnsat a ON a.code = c.code AND a.atn = 'ATC_LEVEL'
    WHERE c.sab = 'ATC' AND NOT starts_with(c.tty, 'RXN')
)
SELECT DISTINCT l1.code AS atc_1_code, l1.str AS atc_1_name, l2.code AS atc_2_code, l2.str AS atc_2_name,
       l3.code AS atc_3_code, l3.str AS atc_3_name, l4.code AS atc_4_code, l4.str AS atc_4_name,
       l5.code AS atc_5_code, l5.str AS atc_5_name, l5.rxcui AS ingredient_rxcui, l5.tty AS ingredient_tty
FROM classes l5
LEFT JOIN classes l4 ON l4.level = '4' AND l4.code = l5.code[:5]
LEFT JOIN classes l3 ON l3.level = '3' AND l3.code = l4.code[:4]
LEFT JOIN classes l2 ON l2.level = '2' AND l2.code = l3.code[:3]
LEFT JOIN classes l1 ON l1.level = '1' AND l1.code = l2.code[:1]
WHERE l5.level = '5'
