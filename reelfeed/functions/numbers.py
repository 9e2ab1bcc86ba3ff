"""Numeric parsing of string fields. Non-numeric input yields null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimals only: no exponent, NaN or digit grouping, and the integer part must fit an int.
NUMBER_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]+)?\z"

MIN_RATING = 1
MAX_RATING = 10

# The highest-scale decimal in which Spark subtracts two ratings without rounding. Threshold
# comparisons need it because 8.2 - 7.2 is less than 1 in binary floating point.
RATING_DECIMAL_TYPE = "decimal(37, 35)"


def number(text: Column | str, as_type: str = "double") -> Column:
    """Parse a string as a number, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast(as_type))


def whole_number(text: Column | str, as_type: str = "bigint") -> Column:
    """Parse a string as an integer, truncating any fractional part."""
    trimmed = F.trim(text)
    integer_part = F.substring_index(trimmed, ".", 1)
    return F.when(trimmed.rlike(NUMBER_PATTERN), integer_part.try_cast(as_type))


def valid_rating(
    text: Column | str = "averageRating", as_type: str = "double"
) -> Column:
    """Parse a string as a rating, returning null if it is out of range."""
    in_range = number(text).between(MIN_RATING, MAX_RATING)
    return F.when(in_range, F.trim(text).try_cast(as_type))


def cast_rating_columns(
    rating_type: str = "double", votes_type: str = "bigint"
) -> dict[str, Column]:
    """Return rating and vote count casts for ``withColumns``, without range validation."""
    return {
        "averageRating": number("averageRating", rating_type),
        "numVotes": whole_number("numVotes", votes_type),
    }


def parse_start_year() -> Column:
    """Parse a title's ``startYear`` as an integer."""
    return whole_number("startYear", "int")


def decade(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return (F.floor(year / 10) * 10).cast("int")
