SELECT *,
    CASE
        WHEN coalesce(country, '') = '' THEN 'no_country'
        WHEN year IS NULL THEN 'no_year'
        WHEN (year::BIGINT - 1952) % 5 <> 0 THEN 'off_grid'
        WHEN count(*) OVER (PARTITION BY country, year) > 1 THEN 'repeated_key'
        WHEN pop IS NULL OR pop <= 0 THEN 'bad_pop'
        WHEN life_exp IS NULL OR NOT isfinite(life_exp) OR life_exp <= 0 THEN 'bad_life_exp'
        ELSE 'ok'
    END AS verdict
FROM country_stats
