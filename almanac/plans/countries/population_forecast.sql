WITH sizes AS (
    SELECT country, year, ln(max(pop)) AS log_pop
    FROM country_stats
    WHERE country IS NOT NULL AND year IS NOT NULL AND pop > 0
    GROUP BY ALL
)
SELECT country, count(*) AS n_years, exp(regr_slope(log_pop, year)) AS yearly_factor,
    exp(avg(log_pop) + regr_slope(log_pop, year) * (2012 - avg(year))) AS pop_2012
FROM sizes
GROUP BY country
HAVING count(*) >= 2
