-- Nulls, empty text, unknown markers and real values of each text column of both dumps.
WITH text_columns AS (
    SELECT 'titles' AS table_name, unnest(['tconst', 'titletype', 'primarytitle', 'originaltitle',
        'isadult', 'startyear', 'endyear', 'runtimeminutes', 'genres', 'source_file'])
            AS column_name
    UNION ALL
    SELECT 'ratings', unnest(['tconst', 'averagerating', 'numvotes', 'source_file'])
),
cells AS (
    SELECT 'titles' AS table_name, column_name, cell
    FROM titles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'ratings', column_name, cell
    FROM ratings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
),
counted AS (SELECT *, cell NOT IN ('', '\N') AS is_real, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empty_count,
    coalesce(sum(n) FILTER (cell = '\N'), 0)::BIGINT AS marker_count,
    count(*) FILTER (is_real) AS distinct_count,
    (max(length(cell)) FILTER (is_real))::INTEGER AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (is_real) AS top_value,
    coalesce(max(n) FILTER (is_real), 0) AS top_count
FROM text_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
