-- Each genre's titles, share, growth and five-year mean rating per year.
WITH entries AS (
    SELECT unnest(genre_list) AS genre, first_year, rating
    FROM current_titles LEFT JOIN usable_ratings USING (tconst)
    WHERE first_year IS NOT NULL
)
SELECT genre, first_year AS startYear, count(*) AS title_count,
    count(*) / (SELECT count(*) FROM current_titles t WHERE t.first_year = e.first_year)
        AS year_share,
    count(*) - (SELECT count(*) FROM entries p
        WHERE p.genre = e.genre AND p.first_year = e.first_year - 1) AS growth,
    (SELECT avg(rating) FROM entries p
        WHERE p.genre = e.genre AND p.first_year BETWEEN e.first_year - 4 AND e.first_year
    ) AS rating_5y
FROM entries e
GROUP BY genre, first_year
