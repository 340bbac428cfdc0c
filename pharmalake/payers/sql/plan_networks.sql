SELECT f[1] AS contract_id, f[2] AS plan_id, f[3] AS segment_id, count(*) AS record_count,
       count(DISTINCT f[4]) AS pharmacies, count(DISTINCT f[4]) FILTER (f[6] = 'Y') AS preferred_retail,
       count(DISTINCT f[4]) FILTER (f[9] = 'Y') AS mail_order, count(DISTINCT f[4]) FILTER (f[10] = '1') AS in_area,
       avg(number_text(f[15])::DOUBLE) AS mean_generic_fee_30
FROM records
WHERE dataset = 'plan_pharmacy_networks' AND f[1] IS NOT NULL AND f[2] IS NOT NULL
GROUP BY 1, 2, 3
