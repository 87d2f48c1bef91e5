WITH latest AS (
    SELECT country, year,
        last(pop ORDER BY published_at, revision_id) FILTER (pop IS NOT NULL) AS pop,
        last(life_exp ORDER BY published_at, revision_id) FILTER (life_exp IS NOT NULL) AS life_exp,
        last(gdp_percap ORDER BY published_at, revision_id) FILTER (gdp_percap IS NOT NULL) AS gdp_percap
    FROM country_revisions
    WHERE country IS NOT NULL AND year IS NOT NULL
    GROUP BY country, year
)
SELECT coalesce(panel.country, latest.country) AS country, panel.continent,
    coalesce(panel.year, latest.year) AS year, coalesce(latest.pop, panel.pop) AS pop,
    coalesce(latest.life_exp, panel.life_exp) AS life_exp,
    coalesce(latest.gdp_percap, panel.gdp_percap) AS gdp_percap,
    CASE WHEN latest.year IS NULL THEN 'kept' WHEN panel.year IS NULL THEN 'inserted' ELSE 'updated' END AS row_state
FROM country_stats AS panel
FULL JOIN latest ON latest.country = panel.country AND latest.year = panel.year
