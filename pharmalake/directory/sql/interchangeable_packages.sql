SELECT ndc11_of(f[1]) AS ndc11, f[1] AS ndc, f[2] AS rxcui, f[3] AS qumi_code, f[4] AS package_count,
       f[5] AS supplier, f[6] AS description, f[7] AS dosage_form, f[8] AS dosage_route, f[9] AS strength,
       f[10] AS measure, f[11] AS anda, f[12] AS generic_description, f[13] AS dea
FROM records
WHERE dataset = 'qumi'
