-- The ten most updated titles of each 24-hour window; a window starts every six hours.
WITH windowed AS (
    SELECT tconst, t.primaryTitle,
        time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM logged_updates JOIN current_titles t USING (tconst)
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tconst)::INTEGER AS place,
    tconst, primaryTitle, count(*) AS updates
FROM windowed
GROUP BY window_start, tconst, primaryTitle
QUALIFY place <= 10
