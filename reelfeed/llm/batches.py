"""Arrow UDF helpers that run NumPy code on slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are tens of times larger than the input text, so they are built per slice.
SLICE_SIZE = 1 << 19
SLICE_ROWS = 4096

# Several copies of each Arrow batch are held off-heap. Spark's default batch size is 64 MB.
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"


def iter_slices(
    values: pa.Array, size: int = SLICE_SIZE, rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``rows`` rows and ``size`` bytes or list elements.

    A value larger than ``size`` gets its own slice.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(max_end, start + 1), start + rows)
        yield values[start:end]
        start = end


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    size: int = SLICE_SIZE,
    rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``func`` to slices of a column in an Arrow UDF. Only that column leaves the JVM.

    Also sets a small Arrow batch size on the session unless one is already configured.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(chunk).cast(result_type)
                for chunk in iter_slices(batch, size, rows)
            )

    conf = SparkSession.active().conf
    if conf.get(BATCH_SIZE_SETTING, None) is None:
        conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)
    # Mark the UDF nondeterministic so Catalyst does not inline it into each filter and projection.
    return F.arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()(column)
