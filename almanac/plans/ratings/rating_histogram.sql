SELECT book_rating, count(*) AS n_ratings
FROM book_ratings
LEFT JOIN books USING (isbn)
GROUP BY book_rating
