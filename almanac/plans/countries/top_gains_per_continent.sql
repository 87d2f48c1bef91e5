WITH observations AS (
    SELECT continent, country, year, max(life_exp) AS life_exp
    FROM country_stats
    WHERE isfinite(life_exp)
    GROUP BY ALL
),
gains AS (
    SELECT later.continent, later.year, later.country, later.life_exp - earlier.life_exp AS gain
    FROM observations AS later
    JOIN observations AS earlier USING (continent, country)
    WHERE earlier.year = later.year::BIGINT - 5
)
SELECT continent, year, (row_number() OVER (PARTITION BY continent, year ORDER BY gain DESC, country))::INT AS place,
    country, gain
FROM gains
QUALIFY place <= 3
