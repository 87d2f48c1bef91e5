SELECT category, floor(year / 10)::BIGINT * 10 AS decade,
    count(*) FILTER (coalesce(len(laureates), 0) = 0) AS n_none,
    count(*) FILTER (len(laureates) = 1) AS n_one,
    count(*) FILTER (len(laureates) = 2) AS n_two,
    count(*) FILTER (len(laureates) = 3) AS n_three,
    count(*) FILTER (len(laureates) > 3) AS n_more,
    avg(len(laureates)) AS nlaureates_avg
FROM prizes
GROUP BY ALL
