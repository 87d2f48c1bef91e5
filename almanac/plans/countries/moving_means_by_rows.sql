SELECT country, year, pop, avg(pop) OVER (series ROWS 4 PRECEDING) AS avg_4,
    avg(pop) OVER (series ROWS 5 PRECEDING) AS avg_5
FROM country_stats
WINDOW series AS (PARTITION BY country ORDER BY year NULLS FIRST, pop NULLS FIRST)
