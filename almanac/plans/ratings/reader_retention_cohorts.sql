WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', make_timestamp(epoch_us(rated_at)))::DATE AS week
    FROM rating_feed
    WHERE user_id IS NOT NULL
),
readers AS (
    SELECT user_id, min(week) AS cohort_week,
        NOT EXISTS (SELECT 1 FROM book_ratings WHERE book_ratings.user_id = visits.user_id) AS newcomer
    FROM visits
    GROUP BY user_id
)
SELECT cohort_week, newcomer, ((weeks.week - cohort_week) // 7)::INT AS weeks_since, count(*) AS cohort_size,
    count(visits.user_id) AS n_active, count(visits.user_id) / count(*) AS retention
FROM readers
JOIN (SELECT DISTINCT week FROM visits) AS weeks ON weeks.week >= cohort_week
LEFT JOIN visits ON visits.user_id = readers.user_id AND visits.week = weeks.week
GROUP BY cohort_week, newcomer, weeks.week
