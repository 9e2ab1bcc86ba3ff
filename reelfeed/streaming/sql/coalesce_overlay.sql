-- Every update, completed from each baseline row of its key.
SELECT u.update_id, u.tconst, b.row_no AS baseline_row_no,
    coalesce(u.rating, b.rating) AS averageRating, coalesce(u.votes, b.votes) AS numVotes
FROM logged_updates u LEFT JOIN rating_rows b USING (tconst)
