-- Updates, distinct titles and mean rating per hour of sending and title type.
SELECT date_trunc('hour', sent_at) AS hour_start, t.titleType, count(*) AS updates,
    count(DISTINCT u.tconst) AS active_titles, avg(valid_rating) AS mean_rating
FROM logged_updates u LEFT JOIN current_titles t USING (tconst)
GROUP BY ALL
