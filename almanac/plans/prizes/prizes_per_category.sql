SELECT category, count(*) AS n_prizes
FROM prizes
GROUP BY category
