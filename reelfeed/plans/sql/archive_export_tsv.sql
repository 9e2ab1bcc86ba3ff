-- One tab-separated line per archived record that has any title field.
SELECT array_to_string(
    list_transform(cells, lambda cell: coalesce(regexp_replace(cell, '[\t\r\n]', ' ', 'g'), '\N')),
    chr(9)) AS line_text
FROM (
    SELECT [tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
        runtimeMinutes, genres] AS cells
    FROM archived_titles
)
WHERE list_count(cells) > 0
