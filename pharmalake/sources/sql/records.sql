-- The records of all delimited datasets, with their fields in the list f.
WITH layouts (dataset, sep, quoted, header_line, width) AS (
    VALUES
        ('ob_products', '~', true, 1, 14), ('ob_patent', '~', true, 1, 10), ('ob_exclusivity', '~', true, 1, 5),
        ('purple_book', ',', true, 3, 25), ('unii', chr(9), true, 1, 25), ('qumi', ',', true, 1, 13),
        ('rxterms', '|', false, 1, 18), ('rxterms_ingredients', '|', false, 1, 3), ('rxncui', '|', false, 0, 6),
        ('label_metadata', '|', false, 1, 5), ('label_rxnorm', '|', false, 1, 5),
        ('label_pharm_class', '|', false, 1, 4),
        ('hcris_rpt', ',', true, 1, 18), ('hcris_alpha', ',', true, 1, 5), ('hcris_nmrc', ',', true, 1, 5),
        ('plan_information', '|', true, 1, 14), ('plan_formulary', '|', true, 1, 12),
        ('plan_beneficiary_cost', '|', true, 1, 24), ('plan_pharmacy_networks', '|', true, 1, 20),
        ('plan_pricing', '|', true, 1, 6), ('plan_indications', '|', true, 1, 4),
        ('plan_excluded_drugs', '|', true, 1, 10), ('plan_insulin_cost', '|', true, 1, 13),
        ('plan_geography', '|', true, 1, 7),
        ('covered_entities', ',', true, 4, 14), ('shipping_addresses', ',', true, 4, 8),
        ('contract_pharmacies', ',', true, 4, 9),
        ('hcpcs', ',', true, 1, 4), ('asp_limits', ',', true, 9, 7), ('ndc_hcpcs', ',', true, 9, 7),
        ('ncpdp', chr(9), true, 1, 7), ('fips', ',', true, 1, 8), ('gluten_list', ',', true, 1, 2),
        ('dye_list', ',', true, 1, 2), ('preservative_list', ',', true, 1, 2),
        ('route_forms', ',', true, 1, 2), ('system_names', ',', true, 1, 2)
), cut AS (
    SELECT *, regexp_extract_all(
        sep || line_text,
        replace(if(quoted, '[@]("(?:[^"]|"")*"|[^"@][^@]*|)', '[@]([^@]*)'), '@', sep),
        1
    ) AS written
    FROM landed_lines
    JOIN layouts USING (dataset)
    WHERE line_no > header_line
)
SELECT dataset, file_name, line_no,
       [if(quoted AND starts_with(x, '"'), replace(x[2:-2], '""', '"'), nullif(x, '')) FOR x IN written] AS f
FROM cut
WHERE len(written) = width AND len(array_to_string(written, ',')) = len(line_text)
