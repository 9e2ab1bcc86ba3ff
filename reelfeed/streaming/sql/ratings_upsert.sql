-- Each key of the baseline or the live topic with its final numbers, and what happened to it.
WITH latest AS (
    SELECT tconst,
        last(rating ORDER BY sent_at, partition_no, offset_no, record_no)
            FILTER (rating IS NOT NULL) AS rating,
        last(votes ORDER BY sent_at, partition_no, offset_no, record_no)
            FILTER (votes IS NOT NULL) AS votes
    FROM live_records
    WHERE tconst IS NOT NULL
    GROUP BY tconst
)
SELECT coalesce(b.tconst, l.tconst) AS tconst,
    coalesce(l.rating, b.rating) AS averageRating,
    coalesce(l.votes, b.votes) AS numVotes,
    CASE
        WHEN b.tconst IS NULL THEN 'inserted'
        WHEN coalesce(l.rating, b.rating) IS DISTINCT FROM b.rating THEN 'updated'
        WHEN coalesce(l.votes, b.votes) IS DISTINCT FROM b.votes THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM current_ratings b FULL JOIN latest l ON b.tconst = l.tconst
