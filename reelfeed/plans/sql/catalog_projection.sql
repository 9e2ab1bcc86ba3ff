-- The catalog of the two archives, with the ratings dump as the updates.
WITH completed AS (
    SELECT u.tconst, coalesce(u.rating, b.rating) AS rating, coalesce(u.votes, b.votes) AS votes
    FROM rating_rows u LEFT JOIN archived_ratings b USING (tconst)
)
SELECT t.tconst, primaryTitle, originalTitle, titleType, genres, startYear, runtimeMinutes,
    c.rating AS averageRating, c.votes AS numVotes
FROM archived_titles t LEFT JOIN completed c USING (tconst)
