WITH entries AS (
    SELECT url, unnest(json_extract(body, '$.historicalNdcConcept.historicalNdcTime[*]')) AS entry
    FROM json_answers
    WHERE source = 'ndc_history'
), periods AS (
    SELECT url, entry ->> 'status' AS status, entry ->> 'rxcui' AS related_rxcui,
           unnest(json_extract(entry, '$.ndcTime[*]')) AS period
    FROM entries
)
SELECT DISTINCT CASE WHEN len(codes) = 1 THEN codes[1] END AS ndc, CASE WHEN len(codes) > 1 THEN codes END AS ndc_list,
       period ->> 'startDate' AS start_date, period ->> 'endDate' AS end_date, status, related_rxcui,
       nullif(regexp_extract(url, 'rxcui/(\d+)/', 1), '') AS rxcui
FROM (SELECT *, json_extract_string(period, '$.ndc[*]') AS codes FROM periods)
