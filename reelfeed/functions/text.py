"""String expressions for title keys, names, genres and source paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfeed.schemas import UNKNOWN_MARKER

KEY_PATTERN = r"\Att[0-9]+\z"
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

# Fallback source name for records with no source path.
UNKNOWN_SOURCE = "unknown_file"


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _array_or_empty(array_col: Column) -> Column:
    return F.coalesce(array_col, F.array().cast("array<string>"))


def is_filled(text: Column | str) -> Column:
    """Return whether the string is neither null, empty nor the unknown marker."""
    text = _to_column(text)
    return text.isNotNull() & ~text.isin("", UNKNOWN_MARKER)


def filled(text: Column | str) -> Column:
    """Replace empty strings and the unknown marker with null."""
    return F.when(is_filled(text), _to_column(text))


def is_title_key(text: Column | str) -> Column:
    """Return whether the entire string is ``tt`` followed by digits."""
    return F.coalesce(_to_column(text).rlike(KEY_PATTERN), F.lit(False))


def genre_list(genres: Column | str = "genres") -> Column:
    """Split a comma-separated field into sorted, distinct genres; empty if there are none."""
    distinct_genres = F.array_except(
        F.split(genres, ","), F.array(F.lit(""), F.lit(UNKNOWN_MARKER))
    )
    return _array_or_empty(F.sort_array(distinct_genres))


def comparable_name(name: Column | str) -> Column:
    """Trim and lowercase a name and collapse repeated spaces; null if it is unknown or blank."""
    name = _to_column(name)
    normalized = F.regexp_replace(F.lower(F.trim(name)), " {2,}", " ")
    return F.when((name != UNKNOWN_MARKER) & (F.trim(name) != ""), normalized)


def name_words(name: Column | str) -> Column:
    """Tokenize a name in any script into distinct lowercase words; empty if it is unknown."""
    words = F.regexp_extract_all(F.lower(filled(name)), F.lit(WORD_PATTERN), 0)
    return _array_or_empty(F.array_distinct(words))


def source_name(source_file: Column | str) -> Column:
    """Extract the file name from a record's source path."""
    return F.coalesce(F.substring_index(source_file, "/", -1), F.lit(UNKNOWN_SOURCE))


def one_line(text: Column | str) -> Column:
    """Replace CR and LF with spaces, and null with an empty string."""
    line = F.coalesce(_to_column(text), F.lit(""))
    for newline_char in "\r\n":
        line = F.replace(line, F.lit(newline_char), F.lit(" "))
    return line
