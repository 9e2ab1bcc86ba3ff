-- The rows of both dumps as JSON objects with their own fields.
SELECT to_json(struct_pack(tconst, titleType, primaryTitle, originalTitle, isAdult, startYear,
    endYear, runtimeMinutes, genres, source_file))::VARCHAR AS payload
FROM title_rows
UNION ALL
SELECT to_json(struct_pack(tconst, averageRating, numVotes, source_file))::VARCHAR
FROM rating_rows
