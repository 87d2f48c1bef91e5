SELECT country, year, CASE WHEN year > 0 THEN ln(year) END AS log_year
FROM country_stats
