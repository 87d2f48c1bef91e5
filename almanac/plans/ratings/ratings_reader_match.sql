SELECT ratings.user_id, isbn, book_rating, accounts.user_id AS matched_user_id, age
FROM book_ratings AS ratings
LEFT JOIN book_users AS accounts ON accounts.user_id = ratings.user_id
