-- Every record of the title archive.
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes,
    genres, source_file
FROM archived_titles
