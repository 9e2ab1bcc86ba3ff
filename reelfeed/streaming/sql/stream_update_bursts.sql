-- A title's sessions of at least five updates; more than half an hour of quiet ends one.
WITH marked AS (
    SELECT tconst, sent_at, update_id, valid_rating,
        sent_at - lag(sent_at) OVER (PARTITION BY tconst ORDER BY sent_at, update_id) AS quiet
    FROM logged_updates
    WHERE tconst IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN quiet > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (
        PARTITION BY tconst ORDER BY sent_at, update_id ROWS UNBOUNDED PRECEDING
    ) AS session_no
    FROM marked
)
SELECT tconst, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS updates,
    min(valid_rating) AS low_rating, max(valid_rating) AS high_rating
FROM numbered
GROUP BY tconst, session_no
HAVING count(*) >= 5
