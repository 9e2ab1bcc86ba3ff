-- What each micro-batch brought, and the size of the stored catalog after it.
WITH batches AS (
    SELECT batch_no, count(*) AS messages,
        (SELECT count(*) FROM live_records r WHERE r.batch_no = m.batch_no) AS updates,
        (SELECT count(*) FROM archived_titles) AS title_records,
        (SELECT count(*) FROM archived_ratings) AS baseline_records
    FROM update_messages m
    GROUP BY batch_no
),
rows_per_key AS (
    SELECT u.batch_no, u.tconst, count(*) AS results
    FROM live_records u LEFT JOIN archived_ratings b USING (tconst)
    GROUP BY ALL
),
extra_rows AS (
    SELECT k.batch_no, sum(results - 1) AS extra
    FROM rows_per_key k JOIN archived_titles USING (tconst)
    GROUP BY ALL
)
SELECT batch_no, messages, updates, updates > 0 AS published, title_records, baseline_records,
    last_value(CASE WHEN updates > 0 THEN title_records + coalesce(extra, 0) END IGNORE NULLS)
        OVER (ORDER BY batch_no)::BIGINT AS catalog_rows
FROM batches LEFT JOIN extra_rows USING (batch_no)
