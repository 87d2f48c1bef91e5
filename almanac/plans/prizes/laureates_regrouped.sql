SELECT category, year,
    list({'firstname': entry.firstname} ORDER BY list_position, entry.firstname NULLS FIRST) AS laureates
FROM (SELECT category, year, generate_subscripts(laureates, 1) AS list_position, unnest(laureates) AS entry FROM prizes)
GROUP BY category, year
