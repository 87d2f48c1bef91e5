WITH firsts AS (SELECT category, year, laureates, unnest(laureates) AS a FROM prizes),
shared AS (
    SELECT DISTINCT a.id AS id_a, b.id AS id_b, category, year
    FROM (SELECT category, year, a, unnest(laureates) AS b FROM firsts)
    WHERE a.id < b.id
)
SELECT id_a, id_b, count(*) AS n_shared, min(year) AS first_year, max(year) AS last_year
FROM shared
GROUP BY id_a, id_b
