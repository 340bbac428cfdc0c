SELECT DISTINCT p.clinical_product_rxcui, p.clinical_product_name, c.component_rxcui, form.name AS dose_form_name,
       i.ingredient_component_rxcui, i.ingredient_component_name, d.atc_code, d.ddd, d.uom, d.adm_route, d.note
FROM clinical_products p
JOIN clinical_product_components c ON c.clinical_product_rxcui = p.clinical_product_rxcui
JOIN concepts form ON form.rxcui = c.dose_form_rxcui AND form.tty = 'DF'
JOIN ingredient_components i ON i.ingredient_rxcui = c.ingredient_rxcui
JOIN rxnconso a ON a.rxcui = i.ingredient_component_rxcui AND a.sab = 'ATC'
JOIN daily_doses d ON d.atc_code = a.code
JOIN records r ON r.dataset = 'route_forms' AND r.f[1] = d.adm_route AND r.f[2] = form.name
