SELECT max(pop) AS max_pop, min(pop) AS min_pop
FROM country_stats
WHERE continent = 'Asia'
