-- The last archived record of each key against its current row in the newer dump.
WITH old_titles AS (
    SELECT tconst, last([titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
        runtimeMinutes, genres] ORDER BY line_no, record_no) AS was
    FROM archived_titles
    WHERE tconst IS NOT NULL
    GROUP BY tconst
),
new_titles AS (
    SELECT tconst, [titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
        runtimeMinutes, genres] AS now
    FROM current_titles
),
compared AS (
    SELECT tconst, was, now, coalesce(now, was) AS kept,
        list_filter(
            ['titleType', 'primaryTitle', 'originalTitle', 'isAdult', 'startYear', 'endYear',
                'runtimeMinutes', 'genres'],
            lambda name, place:
                was IS NOT NULL AND now IS NOT NULL AND was[place] IS DISTINCT FROM now[place]
        ) AS changed_fields
    FROM old_titles FULL JOIN new_titles USING (tconst)
)
SELECT tconst, kept[1] AS titleType, kept[2] AS primaryTitle, kept[3] AS originalTitle,
    kept[4] AS isAdult, kept[5] AS startYear, kept[6] AS endYear, kept[7] AS runtimeMinutes,
    kept[8] AS genres,
    CASE
        WHEN was IS NULL THEN 'inserted'
        WHEN now IS NULL THEN 'deleted'
        WHEN len(changed_fields) > 0 THEN 'updated'
        ELSE 'unchanged'
    END AS outcome,
    changed_fields
FROM compared
