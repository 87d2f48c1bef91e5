SELECT country, replace(country, 'a', 'L') AS country_replaced
FROM country_stats
