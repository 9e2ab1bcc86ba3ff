-- Updates sent more than an hour before the newest one that had already arrived.
SELECT update_id, tconst, sent_at,
    max(sent_at) OVER (
        ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS feed_time,
    (epoch_us(feed_time) - epoch_us(sent_at)) // 1000000 AS seconds_behind
FROM rating_updates
QUALIFY sent_at < feed_time - INTERVAL 1 HOUR
