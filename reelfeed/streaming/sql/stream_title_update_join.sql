-- Live updates with the title records of their key that were sent within half an hour.
SELECT tconst, u.sent_at AS update_sent_at, t.sent_at AS title_sent_at, t.primaryTitle, t.titleType,
    u.rating AS averageRating, u.votes AS numVotes
FROM live_records u JOIN bulk_records t USING (tconst)
WHERE ends_with(t.source_file, 'basics.tsv')
    AND u.sent_at BETWEEN t.sent_at - INTERVAL 30 MINUTE AND t.sent_at + INTERVAL 30 MINUTE
