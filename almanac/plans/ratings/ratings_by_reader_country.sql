SELECT nullif(nullif(lower(trim(string_split(user_location, ',')[-1], ' ')), ''), 'n/a') AS reader_country,
    count(DISTINCT ratings.user_id) AS n_readers, count(book_rating) AS num_ratings,
    avg(book_rating) AS average_book_rating
FROM book_ratings AS ratings
LEFT JOIN book_users USING (user_id)
GROUP BY ALL
