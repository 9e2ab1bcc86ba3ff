-- The hundred titles whose latest rating is furthest above the baseline, and those furthest below.
WITH latest AS (
    SELECT tconst, last(valid_rating ORDER BY sent_at, update_id) AS new_rating
    FROM logged_updates
    WHERE valid_rating IS NOT NULL
    GROUP BY tconst
),
moves AS (
    SELECT tconst, primaryTitle, valid_rating AS old_rating, new_rating,
        new_rating::VARCHAR::DECIMAL(30, 20) - valid_rating::VARCHAR::DECIMAL(30, 20) AS difference
    FROM current_titles JOIN current_ratings USING (tconst) JOIN latest USING (tconst)
)
SELECT CASE WHEN difference > 0 THEN 'up' ELSE 'down' END AS direction,
    row_number() OVER (PARTITION BY direction ORDER BY abs(difference) DESC, tconst)::INTEGER
        AS place,
    tconst, primaryTitle, old_rating, new_rating, difference::VARCHAR::DOUBLE AS delta
FROM moves
WHERE difference <> 0
QUALIFY place <= 100
