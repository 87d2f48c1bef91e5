WITH editions AS (
    SELECT DISTINCT isbn,
        trim(regexp_replace(lower(book_title), '[ \t\r\n]+', ' ', 'g'), ' ') AS work_title,
        trim(regexp_replace(lower(book_author), '[ \t\r\n]+', ' ', 'g'), ' ') AS work_author
    FROM books
    WHERE isbn IS NOT NULL
),
stats AS (
    SELECT work_title, work_author, count(DISTINCT editions.isbn) AS n_editions,
        count(book_rating) AS num_ratings, avg(book_rating::DOUBLE) AS average_book_rating
    FROM editions
    LEFT JOIN book_ratings USING (isbn)
    WHERE work_title <> '' AND work_author <> ''
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY average_book_rating DESC) AS place
FROM stats
WHERE num_ratings > 20
