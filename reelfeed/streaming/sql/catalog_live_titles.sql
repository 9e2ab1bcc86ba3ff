-- Each key's last title record, archived or published, with the last numbers of the live topic.
WITH last_titles AS (
    FROM (
        FROM archived_titles
        UNION ALL
        FROM bulk_records WHERE ends_with(source_file, 'basics.tsv')
    )
    WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tconst
        ORDER BY sent_at DESC NULLS LAST, partition_no DESC, offset_no DESC, line_no DESC,
            record_no DESC
    ) = 1
),
latest AS (
    SELECT tconst,
        last(rating ORDER BY sent_at, partition_no, offset_no, record_no)
            FILTER (rating IS NOT NULL) AS rating,
        last(votes ORDER BY sent_at, partition_no, offset_no, record_no)
            FILTER (votes IS NOT NULL) AS votes
    FROM live_records
    GROUP BY tconst
)
SELECT tconst, primaryTitle, originalTitle, titleType, genres, startYear, runtimeMinutes,
    l.rating AS averageRating, l.votes AS numVotes
FROM last_titles LEFT JOIN latest l USING (tconst)
