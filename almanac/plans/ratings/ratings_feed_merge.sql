WITH deciding AS (
    SELECT *
    FROM rating_feed
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND change_type IN ('rate', 'withdraw')
    QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, event_id DESC) = 1
)
SELECT user_id, isbn, book_rating, rated_at FROM deciding WHERE change_type = 'rate'
UNION ALL
SELECT user_id, isbn, book_rating, NULL FROM book_ratings ANTI JOIN deciding USING (user_id, isbn)
