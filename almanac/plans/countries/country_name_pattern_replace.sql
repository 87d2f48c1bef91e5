SELECT *, regexp_replace(country, '[aA]', 'L', 'g') AS country_replaced_regex
FROM country_stats
