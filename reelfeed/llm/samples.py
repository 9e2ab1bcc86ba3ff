"""Size-limited training samples, selected by hash so that they are independent of partitioning."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfeed.llm.columns import column, valid_text
from reelfeed.scratch import as_table


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign each row a holdout fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(column(id_col).cast("string").cast("binary")) % num_folds


def draw_balanced_sample(
    df: DataFrame, label_counts: Mapping[str, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``label``, ``text``) rows, roughly balanced by label.

    ``label_counts`` maps each label to its row count. Sampling happens before any shuffle, and the
    result includes each row's pseudorandom ``draw`` value.
    """
    rows_per_label = max_rows / max(len(label_counts), 1)
    rates = [
        F.lit(value)
        for label, count in label_counts.items()
        for value in (label, rows_per_label / count)
    ]
    sample = df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    )
    sample = sample.filter(
        F.col("draw") < F.create_map(rates).cast("map<string,double>")[df.label]
    )
    return as_table(sample.distinct().orderBy("draw", "label").limit(max_rows))


def draw_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_rows: int,
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``id``, binary ``label`` and ``text``, one per id.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are skipped. If an id has
    several texts, the lexicographically smallest is used. The sampled labels are broadcast to avoid
    shuffling unsampled texts.
    """
    label = column(label_col).try_cast("double").alias("label")
    sampled_labels = (
        labels.select(column(id_col).alias("id"), label)
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "id").groupBy("id", "label")
    return as_table(labelled.agg(F.min(valid_text("text")).alias("text")))


def collect_feature_matrix(
    sample: DataFrame, features: Column, num_features: int
) -> tuple[np.ndarray, ...]:
    """Collect the feature matrix and labels of a ``draw_labelled_sample`` result to the driver."""
    table = (
        sample.select("id", "label", features.alias("features")).toArrow().sort_by("id")
    )
    values = table["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, num_features), table["label"].to_numpy()
