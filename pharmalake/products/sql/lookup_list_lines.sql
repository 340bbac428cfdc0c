SELECT l.file_name, l.line_no, l.dataset, r.f IS NOT NULL AS accepted, r.f AS fields
FROM landed_lines l
LEFT JOIN records r ON r.file_name = l.file_name AND r.line_no = l.line_no
WHERE l.line_no > 1 AND l.dataset IN ('ncpdp', 'fips', 'gluten_list', 'dye_list', 'preservative_list')
