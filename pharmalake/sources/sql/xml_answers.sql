-- An answer counts as whole if it ends by closing the element that it began with.
SELECT *
FROM api_responses
WHERE ends_with(response, '</' || regexp_extract(response, '<([\w:]+)', 1) || '>')
