SELECT DISTINCT f[1] AS setid, f[2] AS zip_file_name, f[3] AS upload_date, f[4] AS spl_version, f[5] AS title,
       (SELECT coalesce(list_sort(list_distinct(list(c.f[3]))), [])
        FROM records c
        WHERE c.dataset = 'label_rxnorm' AND c.f[1] = v.f[1] AND c.f[2] = v.f[4]) AS rxcuis,
       (SELECT coalesce(list_sort(list_distinct(list(c.f[3]))), [])
        FROM records c
        WHERE c.dataset = 'label_pharm_class' AND c.f[1] = v.f[1] AND c.f[2] = v.f[4]) AS pharma_setids
FROM records v
WHERE dataset = 'label_metadata'
