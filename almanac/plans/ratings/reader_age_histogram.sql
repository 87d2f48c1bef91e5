SELECT floor(age / 10)::BIGINT * 10 AS age_band, count(DISTINCT ratings.user_id) AS n_readers
FROM book_ratings AS ratings
LEFT JOIN book_users USING (user_id)
WHERE ratings.user_id IS NOT NULL
GROUP BY ALL
