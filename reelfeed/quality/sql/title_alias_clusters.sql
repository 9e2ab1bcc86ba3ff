-- For each title, all the titles that chains of shared names reach.
WITH RECURSIVE works AS (FROM current_titles WHERE titleType IS DISTINCT FROM 'tvEpisode'),
named AS (SELECT tconst, unnest([primary_name, original_name]) AS name FROM works),
links AS (
    SELECT DISTINCT a.tconst AS member, b.tconst AS other FROM named a JOIN named b USING (name)
),
reached(tconst, member) AS (
    SELECT tconst, tconst FROM works
    UNION
    SELECT tconst, other FROM reached JOIN links USING (member)
)
SELECT tconst, min(member) AS family_tconst, count(*) AS family_size
FROM reached
GROUP BY tconst
