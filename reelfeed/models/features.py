"""Title feature expressions shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfeed.functions.numbers import parse_start_year, whole_number
from reelfeed.schemas import KEY_COLUMN

FIRST_YEAR, LAST_YEAR = 1870, 2100


def is_held_out_key() -> Column:
    """Return whether a title is in the deterministic 20% holdout set used for evaluation."""
    return F.right(KEY_COLUMN, F.lit(1)).isin("0", "5")


def plausible_year() -> Column:
    """Return the start year, or null for out-of-range values such as 0 or 20111."""
    return F.when(parse_start_year().between(FIRST_YEAR, LAST_YEAR), parse_start_year())


def log_minutes() -> Column:
    """Return the natural log of the runtime in minutes, or null if the runtime is not positive."""
    return F.ln(whole_number("runtimeMinutes"))


def category_token(name: str, value: Column | str) -> Column:
    """Encode a categorical feature value as a token. Null gets its own token."""
    return F.concat_ws("=", F.lit(f"#{name}"), value)
