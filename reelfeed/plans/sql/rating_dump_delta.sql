-- Each ratings file against the one delivered before it, by the last line of each key.
WITH deliveries AS (
    SELECT file_id, lead(delivery_no) OVER (ORDER BY delivery_no) AS next_delivery_no
    FROM tsv_files
    WHERE file_path = 'title.ratings.tsv'
),
counted AS (
    FROM file_records JOIN deliveries USING (file_id)
    WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, tconst ORDER BY line_no DESC) = 1
)
SELECT coalesce(n.delivery_no, o.next_delivery_no) AS delivery_no,
    coalesce(n.tconst, o.tconst) AS tconst,
    CASE WHEN o.tconst IS NULL THEN 'added' WHEN n.tconst IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    n.averageRating, n.numVotes
FROM (FROM counted WHERE next_delivery_no IS NOT NULL) o
    FULL JOIN counted n ON n.delivery_no = o.next_delivery_no AND n.tconst = o.tconst
WHERE n.tconst IS DISTINCT FROM o.tconst
    OR n.averageRating IS DISTINCT FROM o.averageRating
    OR n.numVotes IS DISTINCT FROM o.numVotes
