-- Each current title with its latest numbers, or else its baseline's.
WITH latest AS (
    SELECT tconst,
        last(rating ORDER BY sent_at, update_id) FILTER (rating IS NOT NULL) AS rating,
        last(votes ORDER BY sent_at, update_id) FILTER (votes IS NOT NULL) AS votes
    FROM logged_updates
    GROUP BY tconst
)
SELECT tconst, primaryTitle, originalTitle, titleType, genres, startYear, runtimeMinutes,
    coalesce(l.rating, b.rating) AS averageRating, coalesce(l.votes, b.votes) AS numVotes
FROM current_titles LEFT JOIN current_ratings b USING (tconst) LEFT JOIN latest l USING (tconst)
