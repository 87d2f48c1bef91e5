SELECT later.country, later.year, later.life_exp, earlier.life_exp AS prev_life_exp,
    later.life_exp - earlier.life_exp AS life_exp_diff
FROM country_stats AS later
LEFT JOIN country_stats AS earlier ON earlier.country = later.country AND earlier.year = later.year::BIGINT - 5
