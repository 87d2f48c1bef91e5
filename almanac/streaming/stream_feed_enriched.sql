SELECT event_id, feed.user_id, isbn, book_rating, change_type, rated_at,
    (SELECT min(book_title) FROM books WHERE books.isbn = feed.isbn) AS book_title, age
FROM (SELECT DISTINCT * FROM rating_feed) AS feed
LEFT JOIN book_users USING (user_id)
