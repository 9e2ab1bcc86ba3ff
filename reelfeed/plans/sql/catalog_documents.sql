-- One document per title, with its baseline and its five newest updates.
WITH baselines AS (
    SELECT tconst, {'averageRating': rating, 'numVotes': votes} AS baseline FROM current_ratings
),
activity AS (
    SELECT tconst, count(*) AS updates,
        list({'sent_at': sent_at, 'averageRating': rating, 'numVotes': votes}
            ORDER BY sent_at DESC, update_id DESC)[:5] AS recent
    FROM logged_updates
    GROUP BY tconst
)
SELECT tconst, primaryTitle, titleType, genre_list AS genres, baseline,
    coalesce(updates, 0) AS updates, coalesce(recent, []) AS recent
FROM current_titles LEFT JOIN baselines USING (tconst) LEFT JOIN activity USING (tconst)
