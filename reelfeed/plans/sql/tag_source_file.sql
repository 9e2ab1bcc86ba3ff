-- The key and the source path of every delivered record.
SELECT tconst, source_file FROM file_records
