-- Patterns stand in for an HTML parser, which is enough for pages whose paragraphs are closed.
WITH RECURSIVE page_lines AS (
    SELECT url[37:] AS parent_code,
           unnest(regexp_split_to_array(
               regexp_extract_all(regexp_extract(html, '(?s)id="content".*'), '(?s)<p>(.*?)</p>', 1)[2], '<[^>]*>|\n'
           )) AS line
    FROM scraped_pages
    WHERE starts_with(url, 'https://classes.example/index/?code=') AND len(url[37:]) IN (1, 3, 4)
), line_words AS (
    SELECT parent_code, regexp_extract_all(html_text(line), '[^\s\xA0]+') AS words FROM page_lines
), entries AS (
    SELECT parent_code, words[1] AS atc_code, words[2:] AS rest,
           list_position([1, 3, 4, 5, 7], len(words[1])) AS atc_level,
           list_position(
               [regexp_full_match(regexp_replace(regexp_replace(w, '\.', ''), ',', ''), '\d+') FOR w IN words[2:]], true
           ) AS first_number
    FROM line_words
    WHERE regexp_full_match(words[1], '[\pL\d]+') AND starts_with(words[1], parent_code)
        AND len(words[1]) IN (3, 4, 5, 7) AND len(words[1]) > len(parent_code)
), visited AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'G', 'H', 'J', 'L', 'M', 'N', 'P', 'R', 'S', 'V']) AS code
    UNION
    SELECT atc_code FROM entries JOIN visited ON parent_code = code
)
SELECT DISTINCT parent_code, atc_code,
       CASE WHEN len(rest) = 0 THEN 'N/A'
            ELSE coalesce(array_to_string(rest[:coalesce(first_number - 1, len(rest))], ' '), '') END AS atc_name,
       atc_level
FROM entries
WHERE parent_code IN (SELECT code FROM visited)
