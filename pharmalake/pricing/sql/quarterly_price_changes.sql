WITH changes AS (
    SELECT *, CASE
        WHEN ndc IN (SELECT ndc FROM ndc_to_product WHERE product_tty IN ('SBD', 'BPCK')) THEN 'brand'
        WHEN ndc IN (SELECT ndc FROM ndc_to_product) THEN 'generic' ELSE 'unknown' END AS kind
    FROM price_history
    WHERE change_type IS NOT NULL
)
SELECT date_trunc('quarter', start_date)::DATE AS quarter_start, quarter(start_date)::INT AS quarter, kind,
       count(DISTINCT ndc) AS ndcs, count(*) FILTER (change_type = 1) AS increases,
       count(*) FILTER (change_type = -1) AS decreases, count(*) FILTER (change_type = 0) AS unchanged,
       max(percent_change) AS max_percent_change, min(percent_change) AS min_percent_change
FROM changes
GROUP BY ALL
