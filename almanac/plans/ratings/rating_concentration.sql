WITH counts AS (
    SELECT isbn, count(*) AS num_ratings
    FROM book_ratings
    WHERE isbn IS NOT NULL AND book_rating IS NOT NULL
    GROUP BY isbn
)
SELECT *, row_number() OVER chart AS place, (sum(num_ratings) OVER chart)::BIGINT AS running_ratings,
    sum(num_ratings) OVER chart / sum(num_ratings) OVER () AS running_share
FROM counts
WINDOW chart AS (ORDER BY num_ratings DESC, isbn)
