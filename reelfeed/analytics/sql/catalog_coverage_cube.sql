-- Titles and rated titles by type, decade and adult flag, with all subtotals.
SELECT grouping(titleType, decade, isAdult)::INTEGER AS rolled_up, titleType, decade, isAdult,
    count(*) AS title_count, count(rating) AS rated_count,
    coalesce(sum(votes), 0)::BIGINT AS total_votes, avg(rating) AS mean_rating
FROM current_titles LEFT JOIN usable_ratings USING (tconst)
GROUP BY CUBE (titleType, decade, isAdult)
HAVING count(*) > 0
