SELECT file_name, line_no, f[1] AS nru, f[2] AS applicant, f[3] AS bla_number, f[4] AS proprietary_name,
       f[5] AS proper_name, f[6] AS bla_type, f[7] AS strength, f[8] AS dosage_form, f[9] AS route_of_administration,
       f[10] AS product_presentation, f[11] AS status, f[12] AS licensure, f[13] AS approval_date,
       f[14] AS ref_product_proper_name, f[15] AS ref_product_proprietary_name, f[16] AS supplement_number,
       f[17] AS submission_type, f[18] AS license_number, f[19] AS product_number, f[20] AS center,
       f[21] AS date_of_first_licensure, f[22] AS exclusivity_expiration_date,
       f[23] AS first_interchangeable_exclusivity_exp_date, f[24] AS ref_product_exclusivity_exp_date,
       f[25] AS orphan_exclusivity_exp_date
FROM records r
WHERE dataset = 'purple_book' AND line_no > 1 + (
    SELECT min(line_no)
    FROM landed_lines l
    WHERE l.file_name = r.file_name AND l.line_no > 3 AND replace(l.line_text, ',', '') = ''
)
