WITH zeroed AS (SELECT coalesce(pop, 0) AS pop, coalesce(year, 0) AS year FROM country_stats),
complete AS (SELECT pop, year FROM country_stats WHERE pop IS NOT NULL AND year IS NOT NULL)
SELECT
    (SELECT if(min(pop) < max(pop) AND min(year) < max(year), corr(pop, year), NULL) FROM zeroed) AS r_zero,
    (SELECT if(min(pop) < max(pop) AND min(year) < max(year), corr(pop, year), NULL) FROM complete) AS r_skip
