-- The keys with published records that their archive does not have.
WITH compared AS (
    SELECT origin, tconst, sent_at,
        CASE
            WHEN origin <> 'bulk_messages' THEN origin
            WHEN string_split(source_file, '/')[-1] = 'title.basics.tsv' THEN 'title_archive'
            WHEN string_split(source_file, '/')[-1] = 'title.ratings.tsv' THEN 'rating_archive'
        END AS archive_table,
        CASE archive_table
            WHEN 'title_archive' THEN to_json([titleType, primaryTitle, originalTitle, isAdult,
                startYear, endYear, runtimeMinutes, genres])
            WHEN 'rating_archive' THEN to_json([averageRating, numVotes])
        END AS content
    FROM envelope_records
    WHERE tconst IS NOT NULL AND content IS NOT NULL
),
archived AS (FROM compared WHERE origin <> 'bulk_messages')
SELECT archive_table, tconst, count(DISTINCT content) AS missing_records,
    (SELECT count(*) FROM archived a
        WHERE a.archive_table = p.archive_table AND a.tconst = p.tconst) AS archived_records,
    min(sent_at) AS first_sent_at
FROM compared p ANTI JOIN archived USING (archive_table, tconst, content)
GROUP BY archive_table, tconst
