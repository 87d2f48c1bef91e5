WITH sizes AS (SELECT country, year, max(pop) AS pop FROM country_stats WHERE pop > 0 GROUP BY ALL)
SELECT a.year, count(DISTINCT a.country) + 1 AS n_countries, count(*) AS n_pairs,
    avg(abs(a.pop - b.pop)) AS mean_gap, max(abs(a.pop - b.pop)) AS max_gap
FROM sizes AS a
JOIN sizes AS b ON a.year = b.year AND a.country < b.country
GROUP BY a.year
