-- Each row of the title dump as a JSON object.
SELECT row_no, to_json(struct_pack(tconst, titleType, primaryTitle, originalTitle, isAdult,
    startYear, endYear, runtimeMinutes, genres, source_file))::VARCHAR AS payload
FROM title_rows
