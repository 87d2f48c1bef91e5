WITH stats AS (
    SELECT floor(age / 10)::BIGINT * 10 AS age_band, isbn, count(book_rating) AS num_ratings,
        avg(book_rating::DOUBLE) AS average_book_rating
    FROM book_ratings
    JOIN book_users USING (user_id)
    WHERE isbn IS NOT NULL AND age IS NOT NULL
    GROUP BY ALL
)
SELECT age_band, (row_number() OVER (PARTITION BY age_band ORDER BY average_book_rating DESC, isbn))::INT AS place,
    isbn, (SELECT min(book_title) FROM books WHERE books.isbn = stats.isbn) AS book_title,
    num_ratings, average_book_rating
FROM stats
WHERE num_ratings > 20
QUALIFY place <= 10
