SELECT DISTINCT ndc11_of(a.atv) AS ndc11, a.rxcui
FROM open_ndc_attributes a
JOIN concepts p ON p.rxcui = a.rxcui AND p.tty IN ('SCD', 'GPCK', 'SBD', 'BPCK')
