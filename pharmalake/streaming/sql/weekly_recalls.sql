WITH dated AS (
    SELECT *, try_strptime(report_date, '%Y%m%d')::DATE AS day
    FROM recall_reports
    WHERE recall_number <> 'N/A' AND regexp_full_match(report_date, '\d{8}')
)
SELECT day - ((isodow(day) + 4) % 7)::INT AS week_start, classification, count(DISTINCT recall_number) AS recalls,
       count(DISTINCT recall_number) FILTER (status = 'Terminated') AS terminated
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
