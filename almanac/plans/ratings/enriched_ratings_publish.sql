SELECT floor(age / 10)::BIGINT * 10 AS age_band, count(*) AS n_rows, count(book_title) AS n_titled,
    count(DISTINCT ratings.user_id) AS n_readers, coalesce(sum(book_rating), 0)::BIGINT AS rating_sum
FROM book_ratings AS ratings
LEFT JOIN books USING (isbn)
LEFT JOIN book_users USING (user_id)
GROUP BY ALL
