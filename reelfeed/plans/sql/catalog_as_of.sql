-- Each title's latest numbers among the updates received before each of three days.
WITH moments AS (
    SELECT unnest([DATE '2025-03-10', DATE '2025-03-17', DATE '2025-03-24']) AS as_of,
        tconst, primaryTitle, rating, votes
    FROM current_titles LEFT JOIN current_ratings USING (tconst)
)
SELECT as_of, m.tconst, m.primaryTitle, count(update_id) AS known_updates,
    coalesce(last(u.rating ORDER BY sent_at, update_id) FILTER (u.rating IS NOT NULL), m.rating)
        AS averageRating,
    coalesce(last(u.votes ORDER BY sent_at, update_id) FILTER (u.votes IS NOT NULL), m.votes)
        AS numVotes
FROM moments m LEFT JOIN logged_updates u ON u.tconst = m.tconst AND received_at < as_of
GROUP BY as_of, m.tconst, m.primaryTitle, m.rating, m.votes
