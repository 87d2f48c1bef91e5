WITH scores AS (SELECT isbn, book_rating FROM book_ratings WHERE isbn IS NOT NULL AND book_rating BETWEEN 1 AND 10)
SELECT isbn, count(*) AS n_scores, avg(book_rating) AS mean_score,
    (sum(book_rating) + 20 * (SELECT avg(book_rating) FROM scores)) / (count(*) + 20) AS weighted_score
FROM scores
GROUP BY isbn
