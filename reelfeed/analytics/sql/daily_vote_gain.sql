-- Each title's last vote total per day, against that of its previous active day.
WITH closes AS (
    SELECT tconst, sent_at::DATE AS sent_date, last(votes ORDER BY sent_at, update_id)
        AS closing_votes
    FROM logged_updates
    WHERE tconst IS NOT NULL AND votes >= 0
    GROUP BY ALL
)
SELECT *, closing_votes - lag(closing_votes) OVER days AS gain,
    (sent_date - lag(sent_date) OVER days)::INTEGER AS days_since
FROM closes
WINDOW days AS (PARTITION BY tconst ORDER BY sent_date)
