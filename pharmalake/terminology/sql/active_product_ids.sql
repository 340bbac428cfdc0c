SELECT DISTINCT rxcui FROM concepts WHERE active AND tty IN ('SCD', 'GPCK', 'SBD', 'BPCK')
