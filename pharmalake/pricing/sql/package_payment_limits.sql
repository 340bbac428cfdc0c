SELECT DISTINCT p.f[1] AS hcpcs_code, p.f[2] AS labeler_name, p.f[3] AS ndc, p.f[4] AS drug_name,
       ndc11_of(p.f[3]) AS ndc11, number_text(p.f[7])::DOUBLE AS billunitspkg, c.f[2] AS long_description,
       number_text(l.f[4])::DOUBLE AS payment_limit, payment_limit * billunitspkg AS package_limit
FROM records p
LEFT JOIN records c ON c.dataset = 'hcpcs' AND c.f[1] = p.f[1]
LEFT JOIN records l ON l.dataset = 'asp_limits' AND l.f[1] = p.f[1]
WHERE p.dataset = 'ndc_hcpcs' AND p.f[1] IS NOT NULL
