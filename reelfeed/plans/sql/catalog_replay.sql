-- The catalog of the two dumps, with the whole log as one batch of updates.
WITH completed AS (
    SELECT u.tconst, coalesce(u.rating, b.rating) AS rating, coalesce(u.votes, b.votes) AS votes
    FROM logged_updates u LEFT JOIN rating_rows b USING (tconst)
)
SELECT t.tconst, primaryTitle, originalTitle, titleType, genres, startYear, runtimeMinutes,
    c.rating AS averageRating, c.votes AS numVotes
FROM title_rows t LEFT JOIN completed c USING (tconst)
WHERE EXISTS (FROM rating_updates)
