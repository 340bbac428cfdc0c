WITH counted AS (
    SELECT code, count(*) AS occurrences, ndc11_of(code) AS n,
           array_to_string([len(run) FOR run IN string_split(code, '-')], '-') AS shape
    FROM (SELECT atv AS code FROM rxnsat WHERE atn = 'NDC' UNION ALL SELECT ndcpackagecode FROM ndc_package)
    GROUP BY code
)
SELECT code, occurrences,
       CASE WHEN NOT regexp_full_match(code, '[0-9-]+') THEN 'Unknown'
            WHEN shape IN ('10', '11') THEN shape || ' Digit'
            WHEN shape IN ('4-4-2', '5-3-2', '5-4-1', '5-4-2', '5-5', '4-6') THEN shape
            ELSE 'Unknown' END AS format,
       n AS ndc11, n[:9] AS ndc9,
       CASE WHEN n[1] = '0' THEN n[2:5] || '-' || n[6:9] || '-' || n[10:] END AS as_442,
       CASE WHEN n[6] = '0' THEN n[:5] || '-' || n[7:9] || '-' || n[10:] END AS as_532,
       CASE WHEN n[10] = '0' THEN n[:5] || '-' || n[6:9] || '-' || n[11] END AS as_541,
       n[:5] || '-' || n[6:9] || '-' || n[10:] AS as_542
FROM counted
