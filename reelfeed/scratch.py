"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelfeed.filesystem import Location, escape_glob_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Working directory of the innermost active ``run_step`` call in this thread.
_step_folder: ContextVar[Location | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelfeed-")
        Location(spark, folder).remove_at_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_work_folder(spark: SparkSession) -> Location:
    """Create an empty directory in shared storage, deleted when the step or application ends."""
    parent = _step_folder.get() or get_checkpoint_folder(spark)
    folder = Location(spark, f"{parent}/reelfeed-{uuid.uuid4().hex}").make_folder()
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint, truncating its lineage to avoid recomputation.

    Within ``run_step``, write a Parquet table instead so that the step can delete it when it ends.
    """
    if _step_folder.get() is not None:
        return as_table(rows)
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Write the DataFrame as Parquet and read it back. Use instead of ``materialize`` in loops.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the
    estimate's digit count would double each iteration, until planning takes longer than execution.
    """
    path = create_work_folder(rows.sparkSession) / "rows"
    rows.write.parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(path))


def run_step(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Run ``compute``, materialize its result as a table and delete its intermediate files.

    By default, Spark keeps shuffle files and checkpoints until garbage collection runs on the
    driver, so a multi-step job would need disk space for all its steps at once.
    """
    folder = create_work_folder(spark)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        token = _step_folder.set(folder)
        try:
            result = compute()
        finally:
            _step_folder.reset(token)
        return as_table(result)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup)
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits; lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
