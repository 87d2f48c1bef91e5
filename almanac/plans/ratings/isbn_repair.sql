WITH unmatched AS (
    SELECT isbn, count(*) AS n_rows, upper(regexp_replace(isbn, '[^0-9xX]', '', 'g')) AS kept
    FROM book_ratings
    ANTI JOIN books USING (isbn)
    WHERE isbn IS NOT NULL
    GROUP BY isbn
),
cleaned AS (SELECT isbn, n_rows, if(len(kept) BETWEEN 1 AND 10, lpad(kept, 10, '0'), NULL) AS clean_isbn FROM unmatched)
SELECT *,
    CASE
        WHEN regexp_full_match(clean_isbn, '[0-9]{9}[0-9X]')
            THEN list_sum([coalesce(TRY_CAST(clean_isbn[i] AS INT), 10) * (11 - i) FOR i IN range(1, 11)]) % 11 = 0
        ELSE false
    END AS check_ok,
    EXISTS (SELECT 1 FROM books WHERE books.isbn = clean_isbn) AS in_books
FROM cleaned
