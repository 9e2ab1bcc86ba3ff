"""File system access for Python tasks on executors, where Hadoop's Java client is unavailable."""

from pyarrow import fs
from pyspark.sql import SparkSession

PATHS_PER_TASK = 32
TASKS_PER_CORE = 2


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it for a resolved ``Location`` URI."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, relative_path = remainder.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{relative_path}"


def estimate_task_count(spark: SparkSession, num_paths: int) -> int:
    """Return the number of tasks to use for a lightweight operation on ``num_paths`` paths."""
    max_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(num_paths // PATHS_PER_TASK + 1, max_tasks)
