from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelfeed.sources import replay
from reelfeed.streaming.runner import Schedule, for_each_batch
from tests.support import table


def create_tsv_files_df(spark, path: str):
    file_row = {"file_id": 1, "delivery_no": 3, "file_path": path, "header_text": "n"}
    return table(spark, "tsv_files", [file_row])


def test_restores_large_file_as_ordered_part_files(
    spark, as_if_large, folder, tmp_path
):
    lines = [{"file_id": 1, "line_no": -n, "line_text": str(n)} for n in range(500)]

    replay.restore_files(
        create_tsv_files_df(spark, "x/a.tsv"), table(spark, "tsv_lines", lines), folder
    )

    parts = sorted((tmp_path / "delivery-3/x/a.tsv").glob("part-*"))
    assert len(parts) > 1
    assert "".join(map(Path.read_text, parts)).split() == [
        "n",
        *map(str, reversed(range(500))),
    ]


@pytest.mark.parametrize("path", ["../outside.tsv", "/absolute.tsv", "a//b.tsv"])
def test_restore_rejects_unsafe_paths(spark, folder, path):
    with pytest.raises(ValueError, match="inside the drop folder"):
        replay.restore_files(
            create_tsv_files_df(spark, path), table(spark, "tsv_lines", []), folder
        )


def test_replay_preserves_batch_boundaries_and_order_with_uneven_file_counts(
    spark, folder
):
    batch_no = F.when(F.col("id") < 3, 10).when(F.col("id") < 90, 9).otherwise(-1)
    df = spark.range(100, numPartitions=7).withColumn("batch_no", batch_no)
    batch_counts = []

    for_each_batch(
        replay.replay_topic(df, folder / "topic"),
        lambda batch: batch_counts.append(
            dict(batch.rows.groupBy("batch_no").count().collect())
        ),
        Schedule.once(folder / "progress"),
    )

    assert batch_counts == [{-1: 10}, {9: 87}, {10: 3}]
