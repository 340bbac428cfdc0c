WITH released AS (
    SELECT * FROM nadac WHERE as_of_date IS NOT NULL
), newest AS (
    SELECT DISTINCT ON (ndc) * FROM released ORDER BY as_of_date DESC, effective_date DESC, ndc_description DESC
), periods AS (
    SELECT DISTINCT r.ndc, n.ndc_description, r.nadac_per_unit AS price, r.pricing_unit AS unit,
           r.effective_date AS start_date,
           max(r.as_of_date) OVER (PARTITION BY r.ndc, r.nadac_per_unit, r.effective_date) AS sighted
    FROM released r
    JOIN newest n ON n.ndc = r.ndc AND r.effective_date <= n.effective_date
)
SELECT ndc, ndc_description AS nadac_description, price AS nadac_per_unit, unit AS pricing_unit, start_date,
       coalesce(lead(start_date) OVER by_start - 1, sighted + 6) AS end_date,
       row_number() OVER by_sighting = 1 AS is_first_price,
       row_number() OVER by_sighting = count(*) OVER (PARTITION BY ndc) AS is_last_price,
       price - lag(price) OVER by_start AS dollar_change,
       (price - lag(price) OVER by_start)::DOUBLE / nullif(lag(price) OVER by_start, 0)::DOUBLE AS percent_change,
       sign(price - lag(price) OVER by_start)::INT AS change_type,
       price IS NOT NULL AND sighted = (SELECT max(as_of_date) FROM nadac) AS is_from_current_release
FROM periods
WINDOW by_start AS (PARTITION BY ndc ORDER BY start_date, sighted, price, unit),
       by_sighting AS (PARTITION BY ndc ORDER BY sighted, start_date, price, unit)
