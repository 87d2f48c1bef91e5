WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY isbn NULLS FIRST, book_rating NULLS FIRST) AS number
    FROM book_ratings
    WHERE user_id IS NOT NULL
)
SELECT user_id, (number + 49) // 50 AS page,
    list({'isbn': isbn, 'book_rating': book_rating} ORDER BY number) AS shelf
FROM numbered
GROUP BY user_id, page
