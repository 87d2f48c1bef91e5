SELECT ratings.isbn, ratings.user_id, book_rating, book_title, user_location, age
FROM book_ratings AS ratings
LEFT JOIN books USING (isbn)
LEFT JOIN book_users USING (user_id)
