SELECT DISTINCT h.*, n.product_name, n.clinical_product_name, i.ingredient_name,
       CASE WHEN n.product_tty IN ('SCD', 'GPCK') THEN 'generic'
            WHEN n.product_tty IN ('SBD', 'BPCK') THEN 'brand' ELSE 'unknown' END AS generic_brand_indicator,
       h.end_date >= DATE '2025-01-20' - 30 AS is_within_30_days,
       h.end_date >= DATE '2025-01-20' - 60 AS is_within_60_days,
       h.end_date >= DATE '2025-01-20' - 90 AS is_within_90_days,
       h.end_date >= DATE '2025-01-20' - 180 AS is_within_180_days,
       h.end_date >= DATE '2025-01-20' - 365 AS is_within_365_days
FROM price_history h
LEFT JOIN ndc_to_product n ON n.ndc = h.ndc
LEFT JOIN clinical_product_ingredients i ON i.clinical_product_rxcui = n.clinical_product_rxcui
