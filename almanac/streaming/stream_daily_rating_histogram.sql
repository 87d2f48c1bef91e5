SELECT make_timestamp(epoch_us(rated_at))::DATE AS rating_day, book_rating, count(*) AS n_events,
    count(*) FILTER (epoch_us(received_at) - epoch_us(rated_at) > 3600 * 1e6) AS n_late
FROM (SELECT DISTINCT * FROM rating_feed WHERE change_type = 'rate')
GROUP BY ALL
