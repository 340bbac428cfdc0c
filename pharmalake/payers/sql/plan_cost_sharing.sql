WITH typed AS (
    SELECT f, [try_cast(integer_text(x) AS INT) FOR x IN f] AS code,
           [try_cast(number_text(x) AS DECIMAL(14, 2)) FOR x IN f] AS amount,
           MAP {0: 'not offered', 1: 'copay', 2: 'coinsurance'} AS cost_types
    FROM records
    WHERE dataset = 'plan_beneficiary_cost'
)
SELECT f[1] AS contract_id, f[2] AS plan_id, f[3] AS segment_id, code[4] AS coverage_level_id,
       (MAP {0: 'pre-deductible', 1: 'initial coverage', 3: 'catastrophic'})[code[4]] AS coverage_level,
       code[5] AS tier, code[6] AS days_supply_id,
       (MAP {1: '30', 2: '90', 3: 'other', 4: '60'})[code[6]] AS days_supply,
       code[7] AS cost_type_pref_id, cost_types[code[7]] AS cost_type_pref,
       amount[8] AS cost_amt_pref, amount[9] AS cost_min_amt_pref, amount[10] AS cost_max_amt_pref,
       code[11] AS cost_type_nonpref_id, cost_types[code[11]] AS cost_type_nonpref,
       amount[12] AS cost_amt_nonpref, amount[13] AS cost_min_amt_nonpref, amount[14] AS cost_max_amt_nonpref,
       code[15] AS cost_type_mail_pref_id, cost_types[code[15]] AS cost_type_mail_pref,
       amount[16] AS cost_amt_mail_pref, amount[17] AS cost_min_amt_mail_pref, amount[18] AS cost_max_amt_mail_pref,
       code[19] AS cost_type_mail_nonpref_id, cost_types[code[19]] AS cost_type_mail_nonpref,
       amount[20] AS cost_amt_mail_nonpref, amount[21] AS cost_min_amt_mail_nonpref,
       amount[22] AS cost_max_amt_mail_nonpref, f[23] AS tier_specialty_yn, f[24] AS ded_applies_yn
FROM typed
