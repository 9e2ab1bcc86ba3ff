-- For each two genres that a title has together: their titles, lift and mean rating.
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS genre_size
    FROM (
        SELECT tconst, unnest(genre_list) AS genre, rating
        FROM current_titles LEFT JOIN usable_ratings USING (tconst)
    )
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS title_count,
    count(*) * (SELECT count(DISTINCT tconst) FROM entries) / (a.genre_size * b.genre_size) AS lift,
    avg(a.rating) AS mean_rating
FROM entries a JOIN entries b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.genre_size, b.genre_size
