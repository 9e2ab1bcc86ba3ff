WITH numbered AS MATERIALIZED (
    SELECT
        row_number() OVER () AS page, doc_id, source, text, md5(text) AS text_digest,
        string_split(text, chr(10)) AS parts,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), page_lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT
            page, source, site_pages, text_digest,
            unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM numbered
    )
), boilerplate AS (
    SELECT source, trimmed
    FROM page_lines
    WHERE trimmed <> ''
    GROUP BY source, trimmed, site_pages
    HAVING count(DISTINCT text_digest) >= 2 AND count(DISTINCT page) / site_pages > 0.01
), content AS (
    SELECT page, string_agg(line, chr(10) ORDER BY place) AS kept_text, count(*) AS kept_lines
    FROM page_lines ANTI JOIN boilerplate USING (source, trimmed)
    GROUP BY page
)
SELECT
    doc_id,
    source,
    CASE WHEN text IS NOT NULL THEN coalesce(kept_text, '') END AS text,
    coalesce(len(parts), 0)::INTEGER AS n_lines,
    (coalesce(len(parts), 0) - coalesce(kept_lines, 0))::INTEGER AS n_dropped
FROM numbered LEFT JOIN content USING (page)
