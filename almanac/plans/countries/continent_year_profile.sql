SELECT continent, year, count(DISTINCT country) AS n_countries, min(pop) AS min_pop, max(pop) AS max_pop,
    avg(life) AS mean_life_exp,
    sum(life * pop) FILTER (pop > 0) / sum(pop) FILTER (pop > 0 AND life IS NOT NULL) AS weighted_life_exp,
    avg((life > 50)::INT) AS share_above_50
FROM (SELECT *, if(isfinite(life_exp), life_exp, NULL) AS life FROM country_stats)
GROUP BY continent, year
