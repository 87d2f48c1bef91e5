SELECT floor(age / 10)::BIGINT * 10 AS age_band, count(*) AS n_accounts,
    count(*) FILTER (user_id IN (SELECT user_id FROM book_ratings)) AS n_active,
    n_active / n_accounts AS active_share
FROM book_users
GROUP BY age_band
