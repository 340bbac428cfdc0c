SELECT DISTINCT coalesce(a.ndc, r.ndc) AS ndc, a.product_name, a.nadac_description, a.nadac_per_unit,
       s.total_product * a.nadac_per_unit AS nadac_per_pack, r.medication_name AS retail_description,
       r.unit_price AS retail_per_unit, r.unit_billing_price AS retail_per_billing_unit,
       s.total_product * r.unit_amount AS retail_per_pack,
       s.total_product * r.billing_amount AS retail_per_billing_pack,
       s.total_product AS pack_size, s.innermost_unit AS unit_of_measure, s.outermost_unit AS saleable_unit,
       s.packagedescription AS fda_package_description
FROM latest_prices a
FULL JOIN retail_prices r ON r.ndc = a.ndc
LEFT JOIN pack_size s ON s.ndc11 = coalesce(a.ndc, r.ndc)
WHERE coalesce(a.ndc, r.ndc) IS NOT NULL
