-- Size, votes and typical rating of each genre.
SELECT genre, count(*) AS title_count, count(rating) AS rated_count,
    coalesce(sum(votes), 0)::BIGINT AS total_votes, avg(rating) AS mean_rating,
    sum(rating * votes) / sum(votes) AS weighted_rating, median(rating) AS median_rating
FROM (
    SELECT *, unnest(genre_list) AS genre
    FROM current_titles LEFT JOIN usable_ratings USING (tconst)
)
GROUP BY genre
