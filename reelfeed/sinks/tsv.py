"""TSV sink that writes the same format as the delivered input files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfeed.filesystem import Location
from reelfeed.schemas import UNKNOWN_MARKER

# Write values verbatim. They never contain CR, so using CR as both the quote and the comment
# character effectively disables quoting.
VERBATIM_TSV = {
    "sep": "\t",
    "header": "true",
    "extension": "tsv",
    "quote": "\r",
    "comment": "\r",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_tsv(df: DataFrame, folder: str | Location) -> None:
    """Write string columns to a new folder of UTF-8 ``.tsv`` files, each with a header.

    Nulls are written as ``UNKNOWN_MARKER``. Tabs and line breaks in values become spaces.
    """
    sanitized_cols = [
        F.coalesce(F.translate(name, "\t\r\n", "   "), F.lit(UNKNOWN_MARKER)).alias(
            name
        )
        for name in df.columns
    ]
    df.select(*sanitized_cols).write.options(**VERBATIM_TSV).csv(str(folder))
