SELECT 'null_user' AS check_name, count(*) AS n_found FROM book_ratings WHERE user_id IS NULL
UNION ALL
SELECT 'null_isbn', count(*) FROM book_ratings WHERE isbn IS NULL
UNION ALL
SELECT 'null_rating', count(*) FROM book_ratings WHERE book_rating IS NULL
UNION ALL
SELECT 'rating_out_of_range', count(*) FROM book_ratings WHERE book_rating < 0 OR book_rating > 10
UNION ALL
SELECT 'unknown_user', count(user_id) FROM book_ratings ANTI JOIN book_users USING (user_id)
UNION ALL
SELECT 'unknown_isbn', count(isbn) FROM book_ratings ANTI JOIN books USING (isbn)
UNION ALL
SELECT 'repeated_pair', count(*) FILTER (user_id IS NOT NULL AND isbn IS NOT NULL)
FROM (SELECT user_id, isbn FROM book_ratings GROUP BY user_id, isbn HAVING count(*) > 1)
UNION ALL
SELECT 'repeated_isbn', count(isbn) FROM (SELECT isbn FROM books GROUP BY isbn HAVING count(*) > 1)
UNION ALL
SELECT 'unrated_book', count(DISTINCT isbn) FROM books ANTI JOIN book_ratings USING (isbn)
UNION ALL
SELECT 'idle_user', count(*) FROM book_users ANTI JOIN book_ratings USING (user_id)
