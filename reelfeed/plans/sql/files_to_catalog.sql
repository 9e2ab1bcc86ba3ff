-- The catalog of the first title and ratings files, with the last ratings file as the updates.
WITH deliveries AS (
    SELECT file_path AS source_file, min(delivery_no) AS earliest, max(delivery_no) AS latest
    FROM tsv_files
    GROUP BY file_path
),
delivered AS (FROM file_records JOIN deliveries USING (source_file)),
first_titles AS (FROM delivered WHERE source_file = 'title.basics.tsv' AND delivery_no = earliest),
baseline AS (FROM delivered WHERE source_file = 'title.ratings.tsv' AND delivery_no = earliest),
feed AS (FROM delivered WHERE source_file = 'title.ratings.tsv' AND delivery_no = latest),
completed AS (
    SELECT u.tconst, coalesce(u.rating, b.rating) AS rating, coalesce(u.votes, b.votes) AS votes
    FROM feed u LEFT JOIN baseline b USING (tconst)
)
SELECT t.tconst, primaryTitle, originalTitle, titleType, genres, startYear, runtimeMinutes,
    c.rating AS averageRating, c.votes AS numVotes
FROM first_titles t LEFT JOIN completed c USING (tconst)
WHERE EXISTS (FROM feed)
