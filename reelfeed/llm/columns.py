"""Helpers for referencing and adding columns without colliding with input column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def valid_text(name: str) -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(name))


def nulls_last(value: Column) -> Column:
    """Build a struct sort key that orders by ``value`` with nulls last."""
    return F.struct(value.isNull().alias("is_null"), value.alias("value"))


def pack(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in the ``ROW`` struct and add the working columns alongside it."""
    aliased_cols = [value.alias(name) for name, value in working_cols.items()]
    return df.select(F.struct("*").alias(ROW), *aliased_cols)


def unpack(packed_df: DataFrame, /, **outputs: Column) -> DataFrame:
    """Restore the input columns. Each output replaces a column of the same name or is appended."""
    outputs_by_name = {
        name.lower(): value.alias(name) for name, value in outputs.items()
    }
    input_names = packed_df.schema[ROW].dataType.names
    # Select by position because the input may have duplicate column names, e.g. after a join.
    flat_df = packed_df.select(f"{ROW}.*", *outputs_by_name.values())
    flat_df = flat_df.toDF(*(f"_{index}" for index in range(len(flat_df.columns))))
    pending_outputs = {
        name.lower(): F.col(f"_{index}").alias(name)
        for index, name in enumerate(outputs, len(input_names))
    }
    restored_cols = [
        pending_outputs.pop(name.lower(), F.col(f"_{index}").alias(name))
        for index, name in enumerate(input_names)
        if name.lower() in pending_outputs or name.lower() not in outputs_by_name
    ]
    return flat_df.select(*restored_cols, *pending_outputs.values())


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed_df = pack(df, result=struct_col)
    field_names = packed_df.schema["result"].dataType.names
    return unpack(packed_df, **{name: F.col("result")[name] for name in field_names})
