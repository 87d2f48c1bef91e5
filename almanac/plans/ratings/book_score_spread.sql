WITH scored AS (
    SELECT isbn, count(*) AS n_scores, list(book_rating ORDER BY book_rating) AS scores,
        stddev_samp(book_rating) AS stddev_score
    FROM book_ratings
    WHERE isbn IS NOT NULL AND book_rating BETWEEN 1 AND 10
    GROUP BY isbn
)
SELECT isbn, n_scores,
    [len([score FOR score IN scores IF score = step]) FOR step IN range(1, 11)] AS score_counts,
    scores[(n_scores + 1) // 2] AS median_score, stddev_score
FROM scored
WHERE n_scores > 20
