-- The updated keys that no title has.
SELECT tconst, count(*) AS updates, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    EXISTS (FROM ratings r WHERE r.tconst = u.tconst) AS has_baseline,
    (SELECT min(t.tconst) FROM titles t WHERE t.tconst = lower(trim(u.tconst, ' ')))
        AS repaired_tconst
FROM rating_updates u ANTI JOIN titles USING (tconst)
GROUP BY tconst
