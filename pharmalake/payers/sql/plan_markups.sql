-- Every markup, from which the tests take exact quantiles.
SELECT f[1] AS contract_id, number_text(f[6])::DOUBLE / h.nadac_per_unit::DOUBLE AS markup
FROM records
JOIN price_history h ON h.ndc = f[4] AND h.is_last_price AND h.nadac_per_unit > 0
WHERE dataset = 'plan_pricing' AND contract_id IS NOT NULL AND markup IS NOT NULL
