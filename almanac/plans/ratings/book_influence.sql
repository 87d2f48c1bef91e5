WITH RECURSIVE links AS (
    SELECT DISTINCT 'reader ' || user_id AS reader, 'book ' || isbn AS book
    FROM book_ratings
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL
),
edges AS (
    SELECT *, count(*) OVER (PARTITION BY sender) AS degree
    FROM (SELECT reader AS sender, book AS receiver FROM links UNION ALL SELECT book, reader FROM links)
),
equal_share AS (SELECT 1 / count(DISTINCT sender) FROM edges),
ranks (iteration, node, degree, influence) AS (
    SELECT DISTINCT 0, sender, degree, (FROM equal_share) FROM edges
    UNION ALL
    SELECT iteration + 1, receiver, count(*), 0.15 * (FROM equal_share) + 0.85 * sum(influence / edges.degree)
    FROM ranks
    JOIN edges ON sender = node
    WHERE iteration < 20
    GROUP BY iteration, receiver
)
SELECT substr(node, len('book ') + 1) AS isbn, degree AS n_readers, influence
FROM ranks
WHERE iteration = 20 AND starts_with(node, 'book ')
