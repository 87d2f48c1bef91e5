WITH changes AS (
    SELECT country, year, life_exp - lag(life_exp) OVER series AS life_exp_diff
    FROM country_stats
    WINDOW series AS (PARTITION BY country ORDER BY year NULLS FIRST, life_exp NULLS FIRST)
)
SELECT *, if(life_exp_diff IS NULL, NULL, rank() OVER (ORDER BY life_exp_diff DESC NULLS LAST)) AS place
FROM changes
ORDER BY life_exp_diff DESC NULLS LAST
