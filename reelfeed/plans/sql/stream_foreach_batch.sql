-- Every live record, completed from each row of its key in the ratings dump.
SELECT u.tconst, coalesce(u.rating, b.rating) AS averageRating,
    coalesce(u.votes, b.votes) AS numVotes, u.batch_no
FROM live_records u LEFT JOIN rating_rows b USING (tconst)
