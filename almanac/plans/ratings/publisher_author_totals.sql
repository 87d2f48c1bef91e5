WITH owners AS (
    SELECT isbn, publisher, book_author
    FROM books
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY publisher NULLS LAST, book_author NULLS LAST) = 1
)
SELECT CASE grouping(publisher, book_author) WHEN 0 THEN 'author' WHEN 1 THEN 'publisher' ELSE 'all' END AS grain,
    publisher, book_author, count(*) AS num_ratings, count(DISTINCT user_id) AS n_readers,
    avg(book_rating) AS average_book_rating
FROM book_ratings
JOIN owners USING (isbn)
WHERE book_rating IS NOT NULL
GROUP BY ROLLUP (publisher, book_author)
HAVING count(*) > 0
