-- Every logged update beside each baseline row of its key.
SELECT u.tconst, u.rating AS averageRating, u.votes AS numVotes, u.update_id,
    b.rating AS baseline_averageRating, b.votes AS baseline_numVotes, b.row_no AS baseline_row_no
FROM logged_updates u LEFT JOIN rating_rows b USING (tconst)
