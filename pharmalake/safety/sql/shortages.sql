SELECT detail_url, name, id, items['Reason'] AS shortage_reasons, items['Resupply'] AS resupply_dates,
       items['Alternatives'] AS alternatives_and_management, items['Implications'] AS care_implications,
       items['Safety'] AS safety_notices,
       try_strptime(regexp_extract(stamp, 'Created (\pL+ \d\d?, \d{4})', 1), '%B %d, %Y')::DATE AS created_date,
       try_strptime(regexp_extract(stamp, 'Updated (\pL+ \d\d?, \d{4})', 1), '%B %d, %Y')::DATE AS updated_date
FROM (SELECT *, regexp_extract(html, '(?s)id="1_lblUpdated"><p>(.*?)</p>', 1) AS stamp FROM shortage_pages)
