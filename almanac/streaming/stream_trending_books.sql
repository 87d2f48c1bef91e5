WITH rated AS (
    SELECT DISTINCT event_id, isbn, make_timestamp(epoch_us(rated_at))::DATE AS rated_on
    FROM rating_feed
    WHERE change_type = 'rate' AND isbn IS NOT NULL
),
counts AS (
    SELECT period_start, isbn, count(*) AS n_events
    FROM (SELECT isbn, rated_on - unnest(range(7))::INT AS period_start FROM rated)
    GROUP BY ALL
)
SELECT period_start, (row_number() OVER (PARTITION BY period_start ORDER BY n_events DESC, isbn))::INT AS place,
    isbn, n_events
FROM counts
QUALIFY place <= 10
