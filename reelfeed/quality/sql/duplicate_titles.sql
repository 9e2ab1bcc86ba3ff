-- Titles that share name, type and year with another, and the most voted key of each group.
SELECT tconst, count(*) OVER same_work AS group_size,
    first_value(tconst) OVER (same_work ORDER BY votes DESC NULLS LAST, tconst) AS keep_tconst
FROM current_titles LEFT JOIN current_ratings USING (tconst)
WHERE primary_name IS NOT NULL AND first_year IS NOT NULL AND titleType <> 'tvEpisode'
WINDOW same_work AS (PARTITION BY primary_name, titleType, first_year)
QUALIFY group_size > 1
