WITH listed AS (
    SELECT DISTINCT r ->> 'ndc' AS ndc, r ->> 'medication_name' AS medication_name, r ->> 'brand_name' AS brand_name,
           r ->> 'form' AS form, r ->> 'strength' AS strength,
           r ->> 'unit_price' AS unit_price, r ->> 'unit_billing_price' AS unit_billing_price
    FROM (SELECT unnest(json_extract(body, '$.results[*]')) AS r FROM json_answers WHERE source = 'retail_prices')
)
SELECT * EXCLUDE (unit, billing),
       number_text(unit)::DOUBLE AS unit_amount, number_text(billing)::DOUBLE AS billing_amount
FROM (SELECT *, replace(unit_price, '$', '') AS unit, replace(unit_billing_price, '$', '') AS billing FROM listed)
