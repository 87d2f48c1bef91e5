SELECT *, lag(life_exp) OVER series AS prev_life_exp, life_exp - prev_life_exp AS life_exp_diff,
    year::BIGINT - lag(year) OVER series AS years_apart
FROM country_stats
WINDOW series AS (
    PARTITION BY country
    ORDER BY year NULLS FIRST, life_exp NULLS FIRST, continent NULLS FIRST, pop NULLS FIRST, gdp_percap NULLS FIRST
)
