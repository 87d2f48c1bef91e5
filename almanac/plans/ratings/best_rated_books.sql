WITH stats AS (
    SELECT ratings.isbn, book_title, count(book_rating) AS num_ratings,
        avg(book_rating::DOUBLE) AS average_book_rating
    FROM book_ratings AS ratings
    LEFT JOIN books USING (isbn)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY average_book_rating DESC) AS place
FROM stats
WHERE num_ratings > 20
ORDER BY place
