SELECT country, year, pop,
    avg(pop) OVER (ORDER BY year NULLS FIRST, pop NULLS FIRST ROWS 4 PRECEDING) AS pop_moving_avg
FROM country_stats
WHERE country = 'Bulgaria'
ORDER BY year NULLS FIRST
