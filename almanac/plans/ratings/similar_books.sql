WITH scores AS (
    SELECT user_id, isbn, max(book_rating) AS score
    FROM book_ratings
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating BETWEEN 1 AND 10
    GROUP BY ALL
),
known AS (
    SELECT *, sqrt(sum(score * score) OVER (PARTITION BY isbn)) AS length
    FROM scores
    QUALIFY count(*) OVER (PARTITION BY isbn) > 20
),
pairs AS (
    SELECT a.isbn, b.isbn AS other_isbn, count(*) AS n_common,
        sum(a.score * b.score) / max(a.length * b.length) AS cosine
    FROM known AS a
    JOIN known AS b ON a.user_id = b.user_id AND a.isbn <> b.isbn
    GROUP BY ALL
)
SELECT isbn, (row_number() OVER (PARTITION BY isbn ORDER BY round(cosine, 9) DESC, other_isbn))::INT AS place,
    other_isbn, n_common, cosine
FROM pairs
WHERE n_common >= 3
QUALIFY place <= 10
