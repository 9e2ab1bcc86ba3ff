-- Every row of the title dump beside each completed update of its key.
WITH completed AS (
    SELECT u.tconst, coalesce(u.rating, b.rating) AS rating, coalesce(u.votes, b.votes) AS votes
    FROM logged_updates u LEFT JOIN rating_rows b USING (tconst)
)
SELECT t.tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
    runtimeMinutes, genres, source_file, row_no, c.rating AS averageRating, c.votes AS numVotes
FROM title_rows t LEFT JOIN completed c USING (tconst)
