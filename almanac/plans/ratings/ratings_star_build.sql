WITH catalogue AS (
    SELECT * FROM books
    WHERE isbn IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY isbn
        ORDER BY book_title NULLS LAST, book_author NULLS LAST, year_of_publication NULLS LAST, publisher NULLS LAST
    ) = 1
),
usable AS (
    SELECT *, upper(regexp_replace(isbn, '[^0-9xX]', '', 'g')) AS kept
    FROM book_ratings
    WHERE user_id IS NOT NULL AND isbn <> '' AND book_rating BETWEEN 0 AND 10
),
facts AS (
    SELECT user_id, coalesce(same.isbn, repaired.isbn, usable.isbn) AS isbn,
        max(book_rating) AS book_rating, count(*) AS n_source_rows
    FROM usable
    LEFT JOIN catalogue AS same ON same.isbn = usable.isbn
    LEFT JOIN catalogue AS repaired ON repaired.isbn = if(len(kept) BETWEEN 1 AND 10, lpad(kept, 10, '0'), NULL)
    GROUP BY 1, 2
)
SELECT facts.*, book_title, book_author, age,
    catalogue.isbn IS NOT NULL AS known_book, book_users.user_id IS NOT NULL AS known_reader
FROM facts
LEFT JOIN catalogue ON catalogue.isbn = facts.isbn
LEFT JOIN book_users ON book_users.user_id = facts.user_id
