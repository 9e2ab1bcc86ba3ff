-- Pairs of names of one type and year that are equal but for one code point. DuckDB's levenshtein
-- counts bytes, so it only narrows the pairs down.
WITH names AS (
    SELECT titleType, first_year, primary_name AS name, count(*) AS titles
    FROM current_titles
    WHERE titleType <> 'tvEpisode' AND length(primary_name) >= 10
    GROUP BY ALL
),
near AS MATERIALIZED (
    SELECT titleType, first_year AS startYear, a.name AS name_a, b.name AS name_b,
        a.titles AS titles_a, b.titles AS titles_b
    FROM names a JOIN names b USING (titleType, first_year)
    WHERE CASE WHEN a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
        THEN levenshtein(a.name, b.name) <= 4 END
)
FROM near
WHERE list_bool_or(list_transform(range(greatest(length(name_a), length(name_b))), lambda same:
    left(name_a, same) = left(name_b, same)
    AND substr(name_a, same + 1 + (length(name_a) >= length(name_b))::INTEGER)
        = substr(name_b, same + 1 + (length(name_b) >= length(name_a))::INTEGER)))
