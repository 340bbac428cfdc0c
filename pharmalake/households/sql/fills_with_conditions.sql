WITH fills AS (
    SELECT file_name, line_no,
           [nullif(trim(line_text[span[1]:span[2]], ' '), '') FOR span IN [
               [11, 20], [34, 52], [79, 128], [129, 188], [189, 199], [200, 206], [407, 409], [574, 581],
               [582, 593], [594, 597], [598, -1]
           ]] AS f
    FROM landed_lines
    WHERE dataset = 'meps_medicines' AND trim(line_text, ' ') <> ''
), conditions AS (
    SELECT trim(line_text[11:20], ' ') AS person, nullif(trim(line_text[56:58], ' '), '') AS code
    FROM landed_lines
    WHERE dataset = 'meps_conditions'
)
SELECT file_name, line_no, f[1] AS dupersid, f[2] AS rxrecidx, f[3] AS rxname, f[4] AS rxdrgnam, f[5] AS rxndc,
       f[6] AS rxquanty, f[7] AS rxdaysup, f[8] AS rxxp18x, f[9] AS perwt18f, f[10] AS varstr, f[11] AS varpsu,
       (SELECT coalesce(list_sort(list_distinct(list(code))), []) FROM conditions WHERE person = f[1])
           AS condition_codes
FROM fills
