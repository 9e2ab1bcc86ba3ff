-- One validity interval per run of equal ratings of a title.
WITH points AS (
    SELECT tconst, sent_at, arg_max(rating, update_id) AS rating
    FROM logged_updates
    WHERE tconst IS NOT NULL AND rating IS NOT NULL
    GROUP BY tconst, sent_at
),
changes AS (
    FROM points
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY tconst ORDER BY sent_at)
)
SELECT tconst, row_number() OVER versions AS version_no, rating AS averageRating,
    sent_at AS valid_from, lead(sent_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY tconst ORDER BY sent_at)
