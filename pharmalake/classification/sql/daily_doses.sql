WITH tables AS (
    SELECT url, [
        [nullif(regexp_replace(html_text(cell), '^[\s\xA0]+|[\s\xA0]+$', '', 'g'), '')
         FOR cell IN regexp_extract_all(tr, '(?s)<t[dh]>(.*?)</t[dh]>', 1)]
        FOR tr IN regexp_extract_all(regexp_extract(html, '(?s)<table.*?</table>'), '(?s)<tr>.*?</tr>')
    ] AS table_rows
    FROM scraped_pages
    WHERE url IN (SELECT 'https://classes.example/index/?code=' || atc_code FROM atc_index WHERE atc_level = 4)
), numbered AS (
    SELECT url, [lower(cell) FOR cell IN table_rows[1]] AS headings,
           unnest(table_rows) AS cells, generate_subscripts(table_rows, 1) AS n
    FROM tables
), filled AS (
    SELECT url, n,
           last_value(cells[list_position(headings, 'atc code')] IGNORE NULLS) OVER above AS atc_code,
           last_value(cells[list_position(headings, 'name')] IGNORE NULLS) OVER above AS atc_name,
           cells[list_position(headings, 'ddd')] AS ddd, cells[list_position(headings, 'u')] AS uom,
           cells[list_position(headings, 'adm.r')] AS adm_route, cells[list_position(headings, 'note')] AS note
    FROM numbered
    WHERE n > 1
    WINDOW above AS (PARTITION BY url ORDER BY n)
)
SELECT atc_code, atc_name, ddd, uom, adm_route, note
FROM filled
WHERE len(atc_code) = 7 AND coalesce(ddd, uom, adm_route, note) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY atc_code, ddd, uom, adm_route ORDER BY url, n) = 1
