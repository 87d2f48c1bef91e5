WITH stats AS (
    SELECT isbn, count(book_rating) AS num_ratings, avg(book_rating::DOUBLE) AS average_book_rating
    FROM book_ratings
    WHERE isbn IS NOT NULL
    GROUP BY isbn
    HAVING num_ratings > 20
),
placed AS (
    SELECT 'best' AS side, row_number() OVER (ORDER BY average_book_rating DESC, isbn) AS place, * FROM stats
    UNION ALL
    SELECT 'worst', row_number() OVER (ORDER BY average_book_rating, isbn), * FROM stats
)
SELECT side, place::INT AS place, isbn,
    (SELECT min(book_title) FROM books WHERE books.isbn = placed.isbn) AS book_title,
    num_ratings, average_book_rating
FROM placed
WHERE place <= 10
