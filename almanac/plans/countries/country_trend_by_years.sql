SELECT country, year, pop, avg(pop) OVER (ORDER BY year::BIGINT NULLS FIRST RANGE 20 PRECEDING) AS pop_moving_avg
FROM country_stats
WHERE country = 'Bulgaria'
ORDER BY year NULLS FIRST
