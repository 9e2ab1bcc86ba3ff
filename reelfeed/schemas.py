"""Field names of the title and rating records, and of the catalog built from them."""

from collections.abc import Iterable

KEY_COLUMN = "tconst"
SOURCE_COLUMN = "source_file"

# Sentinel for unknown values in the delivered files.
UNKNOWN_MARKER = "\\N"

# The delivered files that the catalog is built from.
TITLES_FILE = "title.basics.tsv"
RATINGS_FILE = "title.ratings.tsv"

# Fields of the title and ratings files, in header order.
TITLE_FIELDS = (
    "tconst",
    "titleType",
    "primaryTitle",
    "originalTitle",
    "isAdult",
    "startYear",
    "endYear",
    "runtimeMinutes",
    "genres",
)
RATING_FIELDS = ("tconst", "averageRating", "numVotes")
RATING_VALUES = ("averageRating", "numVotes")

# Published records also include their source file.
TITLE_RECORD = (*TITLE_FIELDS, SOURCE_COLUMN)
RATING_RECORD = (*RATING_FIELDS, SOURCE_COLUMN)

# Title fields included in the catalog, in column order.
CATALOG_TITLE_FIELDS = (
    "tconst",
    "primaryTitle",
    "originalTitle",
    "titleType",
    "genres",
    "startYear",
    "runtimeMinutes",
)
CATALOG_FIELDS = (*CATALOG_TITLE_FIELDS, *RATING_VALUES)


def text_schema(fields: Iterable[str]) -> str:
    """Return a DDL schema that declares each of the given fields as a string."""
    return ", ".join(f"`{field}` string" for field in fields)


CATALOG_SCHEMA = (
    f"{text_schema(CATALOG_TITLE_FIELDS)}, averageRating double, numVotes bigint"
)

# Schema of messages read from any topic. Only recorded topics have batch_no set in advance.
MESSAGE_SCHEMA = "partition_no bigint, offset_no bigint, batch_no int, sent_at timestamp_ntz, payload string"

# The live feed's update log: one rating record per row, with sender and receiver timestamps.
UPDATE_LOG_SCHEMA = (
    f"update_id bigint, {text_schema(RATING_RECORD)}, "
    "sent_at timestamp_ntz, received_at timestamp_ntz"
)
