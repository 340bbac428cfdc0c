SELECT ndc, rxcui, start_date, end_date, status, related_rxcui
FROM ndc_history
WHERE ndc IS NOT NULL AND rxcui IS NOT NULL
QUALIFY end_date = max(end_date) OVER (PARTITION BY ndc)
    AND count(*) OVER (PARTITION BY ndc, end_date) = 1
    AND count(*) OVER (PARTITION BY ndc) = count(end_date) OVER (PARTITION BY ndc)
