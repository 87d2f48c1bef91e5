SELECT country, year, pop, avg(pop) OVER (series RANGE 20 PRECEDING) AS avg_20,
    avg(pop) OVER (series RANGE 25 PRECEDING) AS avg_25
FROM country_stats
WINDOW series AS (PARTITION BY country ORDER BY year::BIGINT NULLS FIRST)
