-- The first reason to refuse each update, and the numbers of those that are accepted.
SELECT update_id, tconst,
    CASE
        WHEN tconst IS NULL OR NOT regexp_full_match(tconst, 'tt[0-9]+') THEN 'bad_key'
        WHEN NOT is_known THEN 'unknown_title'
        WHEN NOT has_rating AND NOT has_votes THEN 'no_values'
        WHEN has_rating AND valid_rating IS NULL THEN 'bad_rating'
        WHEN has_votes AND (votes IS NULL OR votes < 0) THEN 'bad_votes'
        ELSE 'accepted'
    END AS verdict,
    CASE WHEN verdict = 'accepted' THEN rating END AS averageRating,
    CASE WHEN verdict = 'accepted' THEN votes END AS numVotes
FROM (
    SELECT update_id, tconst, rating, valid_rating, votes,
        EXISTS (FROM titles t WHERE t.tconst = u.tconst) AS is_known,
        coalesce(averageRating, '') NOT IN ('', '\N') AS has_rating,
        coalesce(numVotes, '') NOT IN ('', '\N') AS has_votes
    FROM logged_updates u
)
