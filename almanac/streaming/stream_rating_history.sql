SELECT event_id, user_id, isbn, book_rating, rated_at AS valid_from, lead(rated_at) OVER history AS valid_to,
    lead(change_type) OVER history AS ended_by
FROM (SELECT DISTINCT * FROM rating_feed)
WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND change_type IN ('rate', 'withdraw')
WINDOW history AS (PARTITION BY user_id, isbn ORDER BY rated_at, event_id)
QUALIFY change_type = 'rate'
