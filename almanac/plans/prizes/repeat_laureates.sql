WITH won AS (
    SELECT DISTINCT entry.id AS laureate_id, year, category
    FROM (SELECT category, year, unnest(laureates) AS entry FROM prizes)
    WHERE category IS NOT NULL AND year IS NOT NULL AND entry.id IS NOT NULL
)
SELECT laureate_id, count(*) AS n_awards, count(DISTINCT category) AS n_categories,
    list({'year': year, 'category': category} ORDER BY year, category) AS awards
FROM won
GROUP BY laureate_id
HAVING count(*) >= 2
