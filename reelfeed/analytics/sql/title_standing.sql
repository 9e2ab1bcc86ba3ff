-- Every rated title's rank by votes, and the share of its type that is rated lower.
SELECT tconst, titleType, rating AS averageRating, votes AS numVotes,
    rank() OVER (ORDER BY votes DESC) AS votes_rank,
    (rank() OVER (PARTITION BY titleType ORDER BY rating) - 1)
        / count(*) OVER (PARTITION BY titleType) AS better_than
FROM current_titles JOIN usable_ratings USING (tconst)
