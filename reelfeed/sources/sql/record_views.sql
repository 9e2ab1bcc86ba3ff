-- Views of the recorded tables that the queries' definitions share.
WITH
-- Every message and archive line, with its JSON object and that object's records array, if any.
payloads AS NOT MATERIALIZED (
    SELECT 'bulk_messages' AS origin, * FROM bulk_messages
    UNION ALL BY NAME SELECT 'update_messages' AS origin, * FROM update_messages
    UNION ALL BY NAME SELECT 'title_archive' AS origin, line_no, line_text AS payload
        FROM title_archive
    UNION ALL BY NAME SELECT 'rating_archive' AS origin, line_no, line_text AS payload
        FROM rating_archive
),
messages AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN json_valid(payload)
            THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object,
        CASE WHEN json_type(object, '$.records') = 'ARRAY'
            THEN json_extract(object, '$.records[*]') END AS elements
    FROM payloads
),
routed_messages AS (
    SELECT *, CASE WHEN json_type(elements[1]) = 'OBJECT' THEN
        coalesce(string_split(elements[1] ->> 'source_file', '/')[-1], 'unknown_file') || '.json'
        ELSE 'rejected' END AS archive_name
    FROM messages
),
message_elements AS NOT MATERIALIZED (
    SELECT * EXCLUDE (payload, object, elements),
        len(list_filter(elements, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0
            AS in_envelope,
        generate_subscripts(elements, 1)::INTEGER AS record_no,
        unnest(elements) AS element
    FROM messages
),
envelope_records AS NOT MATERIALIZED (
    SELECT * EXCLUDE (in_envelope),
        element ->> 'tconst' AS tconst,
        element ->> 'titleType' AS titleType,
        element ->> 'primaryTitle' AS primaryTitle,
        element ->> 'originalTitle' AS originalTitle,
        element ->> 'isAdult' AS isAdult,
        element ->> 'startYear' AS startYear,
        element ->> 'endYear' AS endYear,
        element ->> 'runtimeMinutes' AS runtimeMinutes,
        element ->> 'genres' AS genres,
        element ->> 'averageRating' AS averageRating,
        element ->> 'numVotes' AS numVotes,
        element ->> 'source_file' AS source_file
    FROM message_elements
    WHERE in_envelope
),
-- Every non-empty line of a delivered file as a map from field name to text.
file_maps AS NOT MATERIALIZED (
    SELECT file_id, delivery_no, file_path, line_no, header,
        map(names, list_transform(names, lambda name: CASE
            WHEN name = 'source_file' THEN file_path
            ELSE cells[len(header) + 1 - list_position(list_reverse(header), name)] END)) AS record
    FROM (
        SELECT *, string_split(header_text, chr(9)) AS header,
            list_sort(list_distinct(list_append(header, 'source_file'))) AS names,
            string_split(line_text, chr(9)) AS cells
        FROM tsv_files JOIN tsv_lines USING (file_id)
        WHERE line_text <> ''
    )
),
-- The records of all origins, with the numbers that their text spells.
records AS NOT MATERIALIZED (
    SELECT *,
        try_cast(regexp_extract(averageRating, '^ *(-?[0-9]{1,9}(\.[0-9]+)?) *$', 1) AS DOUBLE)
            AS rating,
        CASE WHEN rating BETWEEN 1 AND 10 THEN rating END AS valid_rating,
        try_cast(regexp_extract(numVotes, '^ *(-?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS BIGINT) AS votes,
        try_cast(regexp_extract(startYear, '^ *(-?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INTEGER)
            AS first_year,
        try_cast(regexp_extract(endYear, '^ *(-?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INTEGER)
            AS last_year,
        try_cast(regexp_extract(runtimeMinutes, '^ *(-?[0-9]{1,9})(\.[0-9]+)? *$', 1) AS INTEGER)
            AS runtime
    FROM (
        SELECT * FROM envelope_records
        UNION ALL BY NAME SELECT 'titles' AS origin, * FROM titles
        UNION ALL BY NAME SELECT 'ratings' AS origin, * FROM ratings
        UNION ALL BY NAME SELECT 'rating_updates' AS origin, * FROM rating_updates
        UNION ALL BY NAME
        SELECT 'tsv_lines' AS origin, file_id, delivery_no, line_no, file_path AS source_file,
            record['tconst'] AS tconst,
            record['titleType'] AS titleType,
            record['primaryTitle'] AS primaryTitle,
            record['originalTitle'] AS originalTitle,
            record['isAdult'] AS isAdult,
            record['startYear'] AS startYear,
            record['endYear'] AS endYear,
            record['runtimeMinutes'] AS runtimeMinutes,
            record['genres'] AS genres,
            record['averageRating'] AS averageRating,
            record['numVotes'] AS numVotes
        FROM file_maps
    )
),
bulk_records AS (FROM records WHERE origin = 'bulk_messages'),
live_records AS (FROM records WHERE origin = 'update_messages'),
archived_titles AS (FROM records WHERE origin = 'title_archive'),
archived_ratings AS (FROM records WHERE origin = 'rating_archive'),
file_records AS (FROM records WHERE origin = 'tsv_lines'),
title_rows AS (FROM records WHERE origin = 'titles'),
rating_rows AS (FROM records WHERE origin = 'ratings'),
logged_updates AS (FROM records WHERE origin = 'rating_updates'),
-- The last row of each key in the two dumps.
current_titles AS (
    SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
        runtimeMinutes, genres, first_year, runtime,
        (floor(first_year / 10) * 10)::INTEGER AS decade,
        list_sort(list_distinct(list_filter(
            string_split(coalesce(genres, ''), ','), lambda genre: genre NOT IN ('', '\N'))))
                AS genre_list,
        nullif(regexp_replace(lower(trim(nullif(primaryTitle, '\N'), ' ')), ' +', ' ', 'g'), '')
            AS primary_name,
        nullif(regexp_replace(lower(trim(nullif(originalTitle, '\N'), ' ')), ' +', ' ', 'g'), '')
            AS original_name
    FROM title_rows
    WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY row_no DESC) = 1
),
current_ratings AS (
    SELECT tconst, averageRating, rating, valid_rating, votes
    FROM rating_rows
    WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY row_no DESC) = 1
),
usable_ratings AS (
    SELECT tconst, rating, votes FROM current_ratings WHERE valid_rating IS NOT NULL AND votes > 0
)
