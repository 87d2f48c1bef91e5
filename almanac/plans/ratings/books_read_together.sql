WITH links AS (SELECT DISTINCT user_id, isbn FROM book_ratings WHERE user_id IS NOT NULL AND isbn IS NOT NULL),
ones AS (SELECT * FROM links QUALIFY count(*) OVER (PARTITION BY isbn) > 20),
twos AS (
    SELECT held.user_id, [held.isbn, ones.isbn] AS grown
    FROM ones AS held
    JOIN ones ON ones.user_id = held.user_id AND ones.isbn > held.isbn
    QUALIFY count(*) OVER (PARTITION BY held.isbn, ones.isbn) > 20
),
threes AS (
    SELECT held.user_id, list_append(held.grown, isbn) AS grown
    FROM twos AS held
    JOIN ones ON ones.user_id = held.user_id AND isbn > held.grown[-1]
    QUALIFY count(*) OVER (PARTITION BY held.grown, isbn) > 20
),
fours AS (
    SELECT held.user_id, list_append(held.grown, isbn) AS grown
    FROM threes AS held
    JOIN ones ON ones.user_id = held.user_id AND isbn > held.grown[-1]
    QUALIFY count(*) OVER (PARTITION BY held.grown, isbn) > 20
)
SELECT grown AS isbns, len(grown)::INT AS set_size, count(*) AS n_readers
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY grown
