-- The first five rows of each dump.
(
    SELECT origin AS input, row_no,
        to_json(struct_pack(tconst, titleType, primaryTitle, originalTitle, isAdult, startYear,
            endYear, runtimeMinutes, genres, source_file))::VARCHAR AS record
    FROM title_rows ORDER BY row_no LIMIT 5
)
UNION ALL
(
    SELECT origin, row_no, to_json(struct_pack(tconst, averageRating, numVotes,
        source_file))::VARCHAR
    FROM rating_rows ORDER BY row_no LIMIT 5
)
