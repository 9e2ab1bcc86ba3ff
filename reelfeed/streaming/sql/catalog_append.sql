-- The catalogs of all micro-batches that have any record.
WITH completed AS (
    SELECT u.batch_no, u.tconst,
        coalesce(u.rating, b.rating) AS rating, coalesce(u.votes, b.votes) AS votes
    FROM live_records u LEFT JOIN archived_ratings b USING (tconst)
),
titles_per_batch AS (
    SELECT unnest((SELECT list(DISTINCT batch_no) FROM live_records)) AS batch_no,
        tconst, primaryTitle, originalTitle, titleType, genres, startYear, runtimeMinutes
    FROM archived_titles
)
SELECT t.*, c.rating AS averageRating, c.votes AS numVotes
FROM titles_per_batch t LEFT JOIN completed c USING (batch_no, tconst)
