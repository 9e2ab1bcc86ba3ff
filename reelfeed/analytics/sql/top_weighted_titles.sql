-- Each type's best 250 titles by a rating that is pulled to the type's mean.
WITH scored AS (
    SELECT *, (votes * rating + 1000 * avg(rating) OVER (PARTITION BY titleType)) / (votes + 1000)
        AS score
    FROM current_titles JOIN usable_ratings USING (tconst)
)
SELECT titleType,
    row_number() OVER (PARTITION BY titleType ORDER BY score DESC, votes DESC, tconst)::INTEGER
        AS place,
    tconst, primaryTitle, rating AS averageRating, votes AS numVotes, score
FROM scored
QUALIFY place <= 250
