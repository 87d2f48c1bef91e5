WITH observations AS (
    SELECT country, year, max(life_exp) AS life_exp
    FROM country_stats
    WHERE country IS NOT NULL AND year IS NOT NULL AND isfinite(life_exp)
    GROUP BY ALL
),
steps AS (
    SELECT *, coalesce(life_exp >= lag(life_exp) OVER (PARTITION BY country ORDER BY year), true) AS starts_run
    FROM observations
),
runs AS (SELECT *, sum(starts_run::INT) OVER (PARTITION BY country ORDER BY year) AS run FROM steps)
SELECT country, min(year) AS from_year, max(year) AS to_year, count(*) - 1 AS n_falls,
    arg_min(life_exp, year) - arg_max(life_exp, year) AS life_exp_lost
FROM runs
GROUP BY country, run
HAVING count(*) > 1
