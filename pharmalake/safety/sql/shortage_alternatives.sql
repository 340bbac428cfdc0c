WITH affected AS (
    SELECT id, ndc_11 FROM shortage_ndcs WHERE ndc_type = 'affected' AND ndc_11 IS NOT NULL
), short AS (
    SELECT id, clinical_product_rxcui, count(DISTINCT ndc) AS affected_ndcs
    FROM affected
    JOIN ndc_to_product ON ndc = ndc_11
    WHERE clinical_product_rxcui IS NOT NULL
    GROUP BY ALL
), others AS (
    SELECT DISTINCT clinical_product_rxcui, n.ndc, h.nadac_per_unit AS price
    FROM ndc_to_product n
    LEFT JOIN price_history h ON h.ndc = n.ndc AND is_last_price AND is_from_current_release AND nadac_per_unit > 0
    WHERE active AND n.ndc NOT IN (SELECT ndc_11 FROM affected)
)
SELECT id, clinical_product_rxcui, affected_ndcs, count(ndc) AS alternative_ndcs,
       first(ndc ORDER BY price, ndc) FILTER (price IS NOT NULL) AS cheapest_ndc, min(price) AS cheapest_per_unit
FROM short
LEFT JOIN others USING (clinical_product_rxcui)
GROUP BY ALL
