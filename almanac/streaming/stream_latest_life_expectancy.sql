WITH observations AS (
    SELECT country, year, max(life_exp) AS life_exp
    FROM country_stats
    WHERE country IS NOT NULL AND year IS NOT NULL AND isfinite(life_exp)
    GROUP BY ALL
)
SELECT *, lag(year) OVER series AS prev_year, life_exp - lag(life_exp) OVER series AS life_exp_diff
FROM observations
WINDOW series AS (PARTITION BY country ORDER BY year)
QUALIFY lead(year) OVER series IS NULL
