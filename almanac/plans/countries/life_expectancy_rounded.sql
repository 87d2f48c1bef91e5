-- Going through text gives the shortest decimal that denotes each double.
WITH decimals AS (
    SELECT country, year, life_exp, TRY_CAST(life_exp::VARCHAR AS DECIMAL(38, 20)) AS exact FROM country_stats
)
SELECT country, year, life_exp,
    coalesce(if(abs(exact) % 0.2 = 0.05, trunc(exact, 1), round(exact, 1))::DOUBLE, life_exp) AS rounded_1,
    coalesce(if(abs(exact) % 0.02 = 0.005, trunc(exact, 2), round(exact, 2))::DOUBLE, life_exp) AS rounded_2
FROM decimals
