-- Per genre, the mean of its titles' latest valid ratings, or else their baseline's.
WITH latest AS (
    SELECT tconst, last(valid_rating ORDER BY sent_at, update_id) AS live_rating
    FROM logged_updates
    WHERE valid_rating IS NOT NULL
    GROUP BY tconst
),
rated AS (
    SELECT unnest(genre_list) AS genre, live_rating, coalesce(live_rating, valid_rating) AS shown
    FROM current_titles LEFT JOIN current_ratings USING (tconst) LEFT JOIN latest USING (tconst)
)
SELECT genre, count(*) AS rated_count, count(live_rating) AS live_count, avg(shown) AS mean_rating
FROM rated
WHERE shown IS NOT NULL
GROUP BY genre
