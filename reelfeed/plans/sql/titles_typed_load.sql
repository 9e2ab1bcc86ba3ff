-- Each distinct row of the title dump, typed, with its problems.
WITH blanked AS (
    SELECT DISTINCT row_no, first_year, last_year, runtime,
        nullif(nullif(COLUMNS(['tconst', 'titleType', 'primaryTitle', 'originalTitle', 'isAdult',
            'startYear', 'endYear', 'runtimeMinutes', 'genres']), ''), '\N')
    FROM title_rows
),
checked AS (
    SELECT *, list_filter([
        CASE WHEN tconst IS NULL OR NOT regexp_full_match(tconst, 'tt[0-9]+') THEN 'key' END,
        CASE WHEN primaryTitle IS NULL OR trim(primaryTitle, ' ') = '' THEN 'name' END,
        CASE WHEN isAdult NOT IN ('0', '1')
            OR (startYear IS NOT NULL AND first_year IS NULL)
            OR (endYear IS NOT NULL AND last_year IS NULL)
            OR (runtimeMinutes IS NOT NULL AND runtime IS NULL) THEN 'unreadable' END,
        CASE WHEN last_year < first_year THEN 'years' END,
        CASE WHEN runtime < 1 THEN 'runtime' END
    ], lambda problem: problem IS NOT NULL) AS problems
    FROM blanked
)
SELECT row_no, tconst, titleType, primaryTitle, originalTitle,
    CASE isAdult WHEN '1' THEN true WHEN '0' THEN false END AS isAdult,
    first_year AS startYear, last_year AS endYear, runtime AS runtimeMinutes,
    list_sort(list_distinct(list_filter(
        string_split(coalesce(genres, ''), ','), lambda genre: genre NOT IN ('', '\N')))) AS genres,
    problems, len(problems) = 0 AS accepted
FROM checked
