SELECT f[1] AS unii, f[2] AS display_name, f[6] AS rxcui, f[7] AS pubchem, f[3] AS rn, f[5] AS ncit,
       f[12] AS ncbi, f[25] AS dailymed,
       CASE WHEN f[1] IN (SELECT f[1] FROM records WHERE dataset = 'gluten_list') THEN true END AS is_gluten,
       CASE WHEN f[1] IN (SELECT f[1] FROM records WHERE dataset = 'dye_list') THEN true END AS is_dye
FROM records
WHERE dataset = 'unii' AND f[1] IS NOT NULL
