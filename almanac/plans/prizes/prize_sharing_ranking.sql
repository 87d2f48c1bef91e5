SELECT *, if(nlaureates_avg IS NULL, NULL, rank() OVER (ORDER BY nlaureates_avg DESC NULLS LAST)) AS place
FROM (SELECT category, avg(len(laureates)::DOUBLE) AS nlaureates_avg FROM prizes GROUP BY category)
ORDER BY nlaureates_avg DESC NULLS LAST
