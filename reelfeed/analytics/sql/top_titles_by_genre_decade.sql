-- The ten most voted titles of each genre and decade.
SELECT genre, decade,
    row_number() OVER (PARTITION BY genre, decade ORDER BY votes DESC, rating DESC, tconst)::INTEGER
        AS place,
    tconst, primaryTitle, rating AS averageRating, votes AS numVotes
FROM (SELECT *, unnest(genre_list) AS genre FROM current_titles JOIN usable_ratings USING (tconst))
WHERE decade IS NOT NULL
QUALIFY place <= 10
