SELECT f[1] AS id_340b, f[2] AS ce_id, f[3] AS entity_type, f[4] AS participating, f[5] AS participating_start_date,
       f[6] AS termination_date, f[7] AS entity_name, f[8] AS entity_sub_division_name, f[10] AS street_address_1,
       f[11] AS street_city, f[12] AS street_state, f[13] AS street_zip,
       (SELECT count(*) FROM records WHERE dataset = 'shipping_addresses' AND f[1] = e.f[1]) AS shipping_addresses,
       (SELECT count(*) FROM records WHERE dataset = 'contract_pharmacies' AND f[1] = e.f[1]) AS contract_pharmacies
FROM records e
WHERE dataset = 'covered_entities' AND list_count(f[1:8] || f[10:13]) > 0
