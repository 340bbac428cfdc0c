SELECT DISTINCT t.f[1] AS rxcui, t.f[8] AS name, t.f[13] AS synonyms, concat(t.f[11], ' ', t.f[10]) AS strength,
       (SELECT coalesce(list_sort(list_distinct(list(i.f[2]))), [])
        FROM records i
        WHERE i.dataset = 'rxterms_ingredients' AND i.f[1] = t.f[1]) AS ingredients
FROM records t
WHERE t.dataset = 'rxterms' AND t.f[12] IS NULL AND t.f[14] IS NULL
