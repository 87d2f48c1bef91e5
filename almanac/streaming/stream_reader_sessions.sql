WITH pauses AS (
    SELECT user_id, isbn, rated_at,
        epoch_us(rated_at) - epoch_us(lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)) AS pause
    FROM (SELECT DISTINCT * FROM rating_feed WHERE user_id IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1e6) OVER (PARTITION BY user_id ORDER BY rated_at) AS visit
    FROM pauses
)
SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at, count(*) AS n_events,
    count(DISTINCT isbn) AS n_books
FROM numbered
GROUP BY user_id, visit
