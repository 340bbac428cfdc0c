WITH RECURSIVE steps AS (
    SELECT DISTINCT f[1] AS retired, f[5] AS successor FROM records WHERE dataset = 'rxncui' AND f[1] IS NOT NULL
), walks AS (
    SELECT retired, successor, [retired] AS visited FROM steps
    UNION ALL
    SELECT w.retired, s.successor, list_append(w.visited, s.retired)
    FROM walks w
    JOIN steps s ON s.retired = w.successor
    WHERE NOT list_contains(w.visited, s.retired)
), ends AS (
    SELECT retired, successor, min(len(visited))::INT AS hops
    FROM walks
    WHERE successor NOT IN (SELECT retired FROM steps)
    GROUP BY ALL
)
SELECT retired AS retired_rxcui, successor AS current_rxcui, hops,
       EXISTS (SELECT 1 FROM rxnconso WHERE rxcui = successor) AS in_release
FROM (SELECT DISTINCT retired FROM steps)
LEFT JOIN ends USING (retired)
