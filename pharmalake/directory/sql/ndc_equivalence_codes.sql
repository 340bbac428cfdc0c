WITH sold AS (
    SELECT DISTINCT ndc11, applicationnumber FROM listed_packages WHERE listing = 'finished' AND ndc11 IS NOT NULL
), codes AS (
    SELECT DISTINCT s.ndc11, o.f[9] AS te_code
    FROM sold s
    JOIN records o ON concat(if(o.f[6] = 'A', 'ANDA', 'NDA'), o.f[7]) = s.applicationnumber
    WHERE o.dataset = 'ob_products'
)
SELECT ndc11, applicationnumber AS application_number, te_code,
       left(te_code, 2) AS first_two_te_code, left(te_code, 1) AS first_one_te_code
FROM sold
JOIN (SELECT * FROM codes QUALIFY count(*) OVER (PARTITION BY ndc11) = 1) USING (ndc11)
