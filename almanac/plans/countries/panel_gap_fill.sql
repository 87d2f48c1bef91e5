WITH known AS (
    SELECT country, year, avg(pop) AS pop FROM country_stats WHERE year IS NOT NULL AND pop > 0 GROUP BY ALL
),
grid AS (
    SELECT country, unnest(range(1952, 2008, 5))::INT AS year
    FROM (SELECT DISTINCT country FROM country_stats WHERE country IS NOT NULL)
),
bracketed AS (
    SELECT grid.country, grid.year,
        max(known.year::DOUBLE) FILTER (known.year <= grid.year) AS year_before,
        arg_max(known.pop, known.year) FILTER (known.year <= grid.year) AS pop_before,
        min(known.year::DOUBLE) FILTER (known.year > grid.year) AS year_after,
        arg_min(known.pop, known.year) FILTER (known.year > grid.year) AS pop_after
    FROM grid
    LEFT JOIN known ON known.country = grid.country
    GROUP BY grid.country, grid.year
)
SELECT country, year,
    CASE
        WHEN year_before = year THEN pop_before
        ELSE pop_before + (pop_after - pop_before) * (year - year_before) / (year_after - year_before)
    END AS pop_filled,
    CASE
        WHEN year_before = year THEN 'observed'
        WHEN pop_filled IS NULL THEN 'missing'
        ELSE 'interpolated'
    END AS origin
FROM bracketed
