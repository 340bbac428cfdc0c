SELECT DISTINCT m.rxcui, p.name AS rxnorm_description,
       atc_1_code, atc_1_name, atc_2_code, atc_2_name, atc_3_code, atc_3_name, atc_4_code, atc_4_name
FROM class_memberships m
LEFT JOIN concepts p ON p.rxcui = m.rxcui AND p.tty IN ('SCD', 'GPCK', 'SBD', 'BPCK')
LEFT JOIN atc_hierarchy h ON h.atc_4_code = m.class_id
WHERE m.rela_source = 'ATCPROD'
