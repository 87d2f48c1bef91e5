WITH shelves AS (
    SELECT user_id, avg(book_rating) AS mean_rating,
        list({'isbn': isbn, 'book_rating': book_rating} ORDER BY isbn NULLS FIRST, book_rating NULLS FIRST) AS shelf
    FROM book_ratings
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, age, coalesce(shelf, []) AS shelf, mean_rating
FROM book_users
FULL JOIN shelves USING (user_id)
