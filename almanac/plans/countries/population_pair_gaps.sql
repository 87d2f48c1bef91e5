SELECT a.country AS a_country, a.pop AS a_pop, b.country AS b_country, b.pop AS b_pop, a.pop - b.pop AS pop_diff
FROM country_stats AS a
JOIN country_stats AS b ON a.year = b.year AND a.country <> b.country
WHERE a.year = 2007
