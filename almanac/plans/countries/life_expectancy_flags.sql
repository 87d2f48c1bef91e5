SELECT *, CASE WHEN life_exp > 50 THEN 1 ELSE 0 END AS adv_col, (life_exp > 50)::INT AS adv_col_nullable
FROM country_stats
