-- Each link of the list pages with its detail page. Patterns stand in for an HTML parser.
WITH anchors AS (
    SELECT unnest(regexp_extract_all(regexp_extract(html, '(?s)"1_dsGridView".*?</table>'), '(?s)<a href.*?</a>')) AS a
    FROM scraped_pages
    WHERE site = 'shortage_list'
), found AS (
    SELECT DISTINCT regexp_extract(a, 'href="([^"]*)"', 1) AS detail_url, html_text(a) AS name FROM anchors
)
SELECT detail_url, name, try_cast(split_part(detail_url, '=', 2) AS BIGINT) AS id, html,
       map_from_entries([
           (regexp_extract(block, 'id="1_lbl(\w+)', 1),
            [html_text(li) FOR li IN regexp_extract_all(block, '(?s)<li>.*?</li>')])
           FOR block IN regexp_extract_all(html, '(?s)<div id="1_lbl.*?</div>')
       ]) AS items
FROM found
LEFT JOIN scraped_pages ON url = 'https://shortages.example/' || detail_url
