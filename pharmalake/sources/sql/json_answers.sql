SELECT url, source, CASE WHEN json_valid(response) THEN response END AS body FROM api_responses
