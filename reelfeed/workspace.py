"""Sources and sinks for a single job run."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from reelfeed.filesystem import Location
from reelfeed.scratch import create_work_folder
from reelfeed.sinks.tables import Table
from reelfeed.sources import replay
from reelfeed.sources.dataset import load_table
from reelfeed.sources.topics import FolderTopic, Topic
from reelfeed.streaming.runner import DEFAULT_INTERVAL, Schedule


@dataclass(frozen=True)
class Live:
    """Configuration for a long-running job: live streams and a persistent work folder.

    Input streams and output topics are keyed by the names of their recorded tables.
    """

    folder: str | Location
    streams: Mapping[str, DataFrame]
    topics: Mapping[str, Topic] = field(default_factory=dict)
    interval: str | None = DEFAULT_INTERVAL


class Workspace:
    """Reads tables from ``data_dir``. Writes only to a new work folder unless ``live`` is set."""

    def __init__(self, spark: SparkSession, data_dir: str, live: Live | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = (
            Location(spark, live.folder) if live else create_work_folder(spark)
        )
        self._live = live

    def table(self, name: str) -> DataFrame:
        """Load a recorded table without transforming it."""
        return load_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Return a topic or the update log as a stream: live if configured, otherwise replayed."""
        if self._live:
            if name not in self._live.streams:
                raise ValueError(f"this job needs a live stream for {name}")
            return self._live.streams[name]
        df = self.table(name)
        replay_fn = (
            replay.replay_topic
            if "batch_no" in df.columns
            else replay.replay_update_log
        )
        return replay_fn(df, self.folder / name)

    def archive(self, name: str) -> Table:
        """Restore a recorded archive as JSON Lines files."""
        return replay.restore_archive(self.table(name), self.folder / name)

    def delivered_files(
        self, condition: Column | None = None
    ) -> list[replay.DeliveredFile]:
        """Restore recorded files to their drop folders, optionally filtered by ``condition``."""
        files_df = self.table("tsv_files")
        filtered_df = files_df if condition is None else files_df.filter(condition)
        return replay.restore_files(
            filtered_df, self.table("tsv_lines"), self.folder / "drops"
        )

    def output(self, name: str, schema: str | None = None) -> Table:
        """Return an output table in the work folder."""
        return Table(self.spark, self.folder / name, schema)

    def topic(self, name: str) -> Topic:
        """Return the live output topic if configured, otherwise a folder-backed topic."""
        if self._live and name in self._live.topics:
            return self._live.topics[name]
        return FolderTopic(self.spark, self.folder / f"topics/{name}")

    def schedule(self) -> Schedule:
        """Return the schedule: replays stop at end of input, live jobs trigger on an interval."""
        return Schedule(
            self.folder / "checkpoint", self._live.interval if self._live else None
        )
