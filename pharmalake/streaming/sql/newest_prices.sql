SELECT ndc, ndc_description, nadac_per_unit, pricing_unit, effective_date, as_of_date,
       min(as_of_date) OVER (PARTITION BY ndc) AS first_as_of_date
FROM nadac
WHERE as_of_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ndc
    ORDER BY as_of_date DESC, effective_date DESC, nadac_per_unit DESC NULLS LAST, ndc_description DESC,
             pricing_unit DESC NULLS LAST
) = 1
