SELECT if(isfinite(mean), round_even(mean, 1), mean) AS mean_1,
    if(isfinite(mean), round_even(mean, 2), mean) AS mean_2
FROM (SELECT avg(life_exp) AS mean FROM country_stats)
