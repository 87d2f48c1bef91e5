SELECT avg(year) AS avg_year, avg(pop) AS avg_pop, avg(life_exp) AS avg_life_exp,
    avg(gdp_percap) AS avg_gdp_percap
FROM country_stats
