WITH approved AS (
    SELECT DISTINCT f[1] AS ingredient, f[2] AS df_route, f[3] AS trade_name, f[4] AS applicant, f[5] AS strength,
           f[6] AS appl_type, f[7] AS appl_no, f[8] AS product_no, f[9] AS te_code, f[10] AS approval_date,
           f[11] AS rld, f[12] AS rs, f[13] AS type, f[14] AS applicant_full_name
    FROM records
    WHERE dataset = 'ob_products'
)
SELECT a.*,
       count(DISTINCT r.f[4]) FILTER (r.dataset = 'ob_patent') AS patent_count,
       count(DISTINCT r.f[4]) FILTER (r.dataset = 'ob_exclusivity') AS exclusivity_count,
       max(try_strptime(r.f[5], '%b %d, %Y')::DATE) FILTER (r.dataset = 'ob_patent') AS last_patent_expiry,
       max(try_strptime(r.f[5], '%b %d, %Y')::DATE) FILTER (r.dataset = 'ob_exclusivity') AS last_exclusivity_date
FROM approved a
LEFT JOIN records r ON r.f[1] = a.appl_type AND r.f[2] = a.appl_no AND r.f[3] = a.product_no
GROUP BY ALL
