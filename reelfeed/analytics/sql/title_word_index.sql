-- For each word of a name: the number of titles that have it, and the ten most voted.
WITH postings AS (
    SELECT DISTINCT tconst, votes, unnest(regexp_extract_all(
        lower(concat_ws(' ', nullif(primaryTitle, '\N'), nullif(originalTitle, '\N'))),
        '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM current_titles LEFT JOIN current_ratings USING (tconst)
)
SELECT word, count(*) AS title_count,
    list(tconst ORDER BY votes DESC NULLS LAST, tconst)[:10] AS top_tconsts
FROM postings
GROUP BY word
