-- The ratings dump in runs of ten rows per source.
SELECT source_file, envelope_no, count(*)::INTEGER AS batch_size,
    list(struct_pack(tconst, averageRating, numVotes, source_file) ORDER BY row_no) AS records
FROM (
    SELECT *, (row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1) // 10 + 1
        AS envelope_no
    FROM rating_rows
)
GROUP BY source_file, envelope_no
