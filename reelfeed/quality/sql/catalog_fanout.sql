-- The keys with more than one catalog row in a full replay.
WITH counted AS (
    SELECT tconst, count(*) AS title_rows,
        (SELECT count(*) FROM ratings r WHERE r.tconst = t.tconst) AS baseline_rows,
        (SELECT count(*) FROM rating_updates u WHERE u.tconst = t.tconst) AS update_rows
    FROM titles t
    GROUP BY tconst
)
SELECT *, title_rows * greatest(update_rows * greatest(baseline_rows, 1), 1) AS catalog_rows,
    catalog_rows / sum(catalog_rows) OVER () AS catalog_share
FROM counted
QUALIFY tconst IS NOT NULL AND catalog_rows > 1
