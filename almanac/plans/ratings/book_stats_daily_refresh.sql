WITH usable AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on
    FROM rating_feed
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND change_type IN ('rate', 'withdraw')
),
standing AS (
    SELECT load_day, isbn, if(change_type = 'rate', book_rating, NULL) AS rating
    FROM (SELECT DISTINCT received_on AS load_day, isbn FROM usable)
    JOIN usable USING (isbn)
    WHERE received_on <= load_day
    QUALIFY row_number() OVER (PARTITION BY load_day, isbn, user_id ORDER BY rated_at DESC, event_id DESC) = 1
)
SELECT load_day, isbn, count(rating) AS num_ratings, avg(rating) AS average_book_rating
FROM standing
GROUP BY load_day, isbn
