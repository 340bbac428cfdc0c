SELECT DISTINCT p.*, c.component_rxcui, c.component_name, f.rxcui AS dose_form_rxcui, f.name AS dose_form_name,
       r.rxcui1 AS dose_form_group_rxcui, g.name AS dose_form_group_name
FROM clinical_products p
LEFT JOIN clinical_product_components c ON c.clinical_product_rxcui = p.clinical_product_rxcui
LEFT JOIN concepts f ON f.rxcui = c.dose_form_rxcui AND f.tty = 'DF'
LEFT JOIN rxnrel r ON r.rxcui2 = f.rxcui AND r.rela = 'isa' AND r.sab = 'RXNORM'
LEFT JOIN concepts g ON g.rxcui = r.rxcui1 AND g.tty = 'DFG'
