WITH expectations (dataset, name, position, not_null, is_unique, accepted) AS (
    VALUES
        ('hcris_rpt', 'rpt_rec_num', 1, true, false, NULL),
        ('hcris_rpt', 'prvdr_ctrl_type_cd', 2, false, false,
         generate_series(1, 13)::VARCHAR[] || [n || ' ' FOR n IN generate_series(1, 9)]),
        ('hcris_rpt', 'prvdr_num', 3, true, false, NULL),
        ('hcris_rpt', 'rpt_stus_cd', 5, true, false, NULL),
        ('covered_entities', 'entity_name', 7, true, false, NULL),
        ('shipping_addresses', '340b_id_street_address', 5, true, false, ['Yes', 'No']),
        ('contract_pharmacies', 'pharmacy_name', 5, true, false, NULL),
        ('contract_pharmacies', 'contract_id', 6, true, true, NULL),
        ('contract_pharmacies', 'pharmacy_id', 7, true, false, NULL),
        ('shortages', 'id', 1, true, true, NULL)
    UNION ALL
    SELECT dataset, name, position, true, false, NULL
    FROM unnest(['hcris_alpha', 'hcris_nmrc']) d (dataset),
         unnest(['rpt_rec_num', 'wksht_cd', 'line_num', 'clmn_num', 'value']) WITH ORDINALITY c (name, position)
    UNION ALL
    SELECT dataset, name, position, true, dataset = 'covered_entities' AND position <= 2,
           CASE WHEN name = 'participating' THEN ['True', 'False'] END
    FROM unnest(['covered_entities', 'shipping_addresses', 'contract_pharmacies']) d (dataset),
         unnest(['340b_id', 'ce_id', 'entity_type', 'participating']) WITH ORDINALITY c (name, position)
), tested AS (
    SELECT dataset, f
    FROM records
    WHERE starts_with(dataset, 'hcris_') OR list_count(if(dataset = 'covered_entities', f[1:8] || f[10:13], f)) > 0
    UNION ALL
    SELECT 'shortages', [id::VARCHAR] FROM shortages
), counted AS (
    SELECT dataset || '.' || name AS subject, f[position] AS value, not_null, is_unique, accepted, count(*) AS row_count
    FROM tested
    JOIN expectations USING (dataset)
    GROUP BY ALL
)
SELECT subject,
       CASE WHEN value IS NULL THEN if(not_null, 'not_null', NULL)
            WHEN is_unique AND row_count > 1 THEN 'unique'
            WHEN NOT list_contains(accepted, value) THEN 'accepted_values' END AS test,
       value, row_count
FROM counted
WHERE test IS NOT NULL
