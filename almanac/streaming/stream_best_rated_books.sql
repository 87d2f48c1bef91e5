SELECT isbn, (SELECT min(book_title) FROM books WHERE books.isbn = ratings.isbn) AS book_title,
    count(book_rating) AS num_ratings, avg(book_rating) AS average_book_rating
FROM book_ratings AS ratings
WHERE isbn IS NOT NULL
GROUP BY isbn
HAVING num_ratings > 20
