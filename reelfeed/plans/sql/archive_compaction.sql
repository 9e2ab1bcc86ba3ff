-- The last archived record of each key, in key order and in envelopes of 1000.
WITH kept AS (
    FROM archived_titles
    WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC, record_no DESC) = 1
)
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes,
    genres, source_file, index // 1000 + 1 AS envelope_no, (index % 1000 + 1)::INTEGER AS record_no,
    count(*) OVER (PARTITION BY index // 1000)::INTEGER AS batch_size
FROM (SELECT *, row_number() OVER (ORDER BY tconst) - 1 AS index FROM kept)
