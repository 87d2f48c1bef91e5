WITH RECURSIVE firsts AS (SELECT laureates, unnest(laureates) AS a FROM prizes),
links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM (SELECT a, unnest(laureates) AS b FROM firsts)
    WHERE a.id IS NOT NULL AND b.id IS NOT NULL
),
reached (laureate_id, origin) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, origin FROM reached JOIN links ON one = laureate_id WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY circle_id) AS circle_size
FROM (SELECT laureate_id, min(origin) AS circle_id FROM reached GROUP BY laureate_id)
