"""File-based tables with atomic, idempotent writes.

``mode("overwrite")`` clears a path before writing, and ``mode("append")`` duplicates a retried
micro-batch. Instead, Spark writes to a staging folder, which is then renamed into the table::

    catalog/snapshot=00000004-<tag>/part-...   supersedes all earlier commits
    catalog/added=00000005-<tag>/part-...      appends to the existing rows
    catalog/_hidden/snapshot=00000003-<tag>/   superseded, and ignored by plain Spark reads
    catalog/_latest/added=00000005-<tag>       empty marker file for a writer's latest commit

Reading the folder directly therefore returns the active commits, and never two snapshots. The tag
is an idempotency key, so a retried micro-batch is a no-op. Like a streaming checkpoint, this
requires a file system with atomic folder renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfeed.filesystem import Location, is_hidden, escape_glob_path

SNAPSHOT = "snapshot"
APPEND = "added"

# A numeric suffix marks a partial snapshot, which only supersedes commits from that number onward.
COMMIT_NAME = re.compile(rf"({SNAPSHOT}\d*|{APPEND})=(\d+)-(.+)")

HIDDEN_FOLDER = "_hidden"
LATEST = "_latest"

# Compact a commit with the newer ones once their combined size reaches this multiple of its own.
GROWTH_FACTOR = 1.5


class Target(Protocol):
    """Interface for catalog sinks. ``replace`` and ``append`` return the rows they wrote."""

    def exists(self) -> bool: ...

    def has_written(self, tag: str) -> bool: ...

    def read(self) -> DataFrame: ...

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame: ...

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame: ...


class _Commit(NamedTuple):
    """Commit metadata that sorts in read order. Appends sort after a concurrent snapshot."""

    number: int
    adds: bool
    name: str
    tag: str | None
    since: int
    is_hidden: bool

    @classmethod
    def named(cls, name: str, is_hidden: bool = False) -> _Commit:
        match = COMMIT_NAME.fullmatch(name)
        if match is None:
            return cls(0, True, name, None, 0, is_hidden)
        commit_type, number, tag = match.groups()
        since = int(re.sub(r"\D", "", commit_type) or 0)
        return cls(int(number), commit_type == APPEND, name, tag, since, is_hidden)

    @property
    def path(self) -> str:
        return f"{HIDDEN_FOLDER}/{self.name}" if self.is_hidden else self.name


class Table:
    """A table stored as a folder of commits. Files from other tools count as its oldest rows.

    Each instance caches the folder listing, so the cost of an append does not grow with the table.
    As with any overwrite, a running scan fails if its rows are replaced.
    """

    is_plainly_readable = True

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self._schema = schema
        self._format = file_format
        self._options = dict(options or {})
        self._written_here: set[str] = set()
        self._own_mark: Location | None = None
        self._by_tag: dict[str | None, _Commit] | None = None
        self._last_listed = 0

    def exists(self) -> bool:
        """Return whether the table has any commits, including empty ones."""
        return bool(self._commits())

    def has_written(self, tag: str) -> bool:
        """Return whether this tag is committed, in which case a retry won't evaluate its input."""
        return tag in self._known()

    def paths(self) -> list[str]:
        """Return the paths of the active commits: the latest snapshot and all later appends."""
        return [
            f"{self.folder}/{commit.path}"
            for commit in _get_active_commits(self._commits())
        ]

    def read(self) -> DataFrame:
        """Read the current rows. A table with no commits reads as empty if it has a schema."""
        return self._load(_get_active_commits(self._commits()))

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append the rows, unless this tag is already committed."""
        commit = self._tagged(tag) or self._write(df, APPEND, tag)
        return self._load([commit])

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table. Existing rows stay readable until the write completes."""
        commit = self._tagged(tag) or self._write_snapshot(df, tag, self._commits())
        return self._load([commit])

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], tag: str | None = None
    ) -> None:
        """Replace the current rows with ``transform(df)``, preserving concurrent appends."""
        if self._tagged(tag) is None:
            commits = self._commits()
            self._write_snapshot(
                transform(self._load(_get_active_commits(commits))), tag, commits
            )

    def adopt(self, folder: Location, tag: str | None = None) -> None:
        """Append files that are already written by moving their folder into the table."""
        if self._tagged(tag) is None:
            self._commit(folder, APPEND, tag)

    def _commits(self) -> list[_Commit]:
        # Commits can move into or out of the hidden folder, so list the root before and after it.
        commits_by_name = {
            name: _Commit.named(name, hidden)
            for folder, hidden in (
                (self.folder, False),
                (self.folder / HIDDEN_FOLDER, True),
            )
            for name in folder.names()
        }
        commits_by_name |= {name: _Commit.named(name) for name in self.folder.names()}
        return sorted(
            commit for name, commit in commits_by_name.items() if not is_hidden(name)
        )

    def _known(self) -> dict[str | None, _Commit]:
        """Return commits by tag. Safe to cache, as only the job that owns a tag can commit it."""
        if self._by_tag is None:
            commits = self._settled()
            self._by_tag = {commit.tag: commit for commit in commits}
            self._last_listed = _next_commit_number(commits) - 1
        return self._by_tag

    def _tagged(self, tag: str | None) -> _Commit | None:
        commit = None if tag is None else self._known().get(tag)
        return commit and commit._replace(
            is_hidden=not (self.folder / commit.name).exists()
        )

    def _load(self, commits: list[_Commit]) -> DataFrame:
        if not commits and self._schema is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        reader = self.spark.read.format(self._format).options(**self._options)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        paths = [escape_glob_path(f"{self.folder}/{commit.path}") for commit in commits]
        return reader.load(paths, recursiveFileLookup=True)

    def _write(
        self,
        df: DataFrame,
        commit_type: str,
        tag: str | None,
        number: int | None = None,
    ) -> _Commit:
        with self.folder.pending_folder() as staging_dir:
            staged_path = staging_dir / "rows"
            df.write.format(self._format).options(**self._options).save(
                str(staged_path)
            )
            self._schema = self._schema or df.schema
            return self._commit(staged_path, commit_type, tag, number)

    def _commit(
        self,
        staged_path: Location,
        commit_type: str,
        tag: str | None,
        number: int | None = None,
    ) -> _Commit:
        commits_by_tag = self._known()
        marker_dir = self.folder / LATEST
        # Invalidate the cache: an interrupted commit may have succeeded, so the next write relists.
        self._by_tag = None
        last_number = max(
            [
                self._last_listed,
                *(_Commit.named(name).number for name in marker_dir.names()),
            ]
        )
        name = (
            f"{commit_type}={number or last_number + 1:08d}-{tag or uuid.uuid4().hex}"
        )
        commit = _Commit.named(
            name, is_hidden=commit_type != APPEND or not self.is_plainly_readable
        )

        old_marker, self._own_mark = self._own_mark, (marker_dir / name).write_text("")
        if old_marker is not None and old_marker.name != name:
            old_marker.remove()
        staged_path.move_to(self.folder / commit.path)
        self._written_here.add(name)
        if not commit.adds:
            commit = next(c for c in self._settled() if c.name == name)
        commits_by_tag[commit.tag] = commit
        self._by_tag = commits_by_tag
        return commit

    def _write_snapshot(
        self,
        df: DataFrame,
        tag: str | None,
        prior_commits: list[_Commit],
        since: int = 0,
    ) -> _Commit:
        commit = self._write(
            df, f"{SNAPSHOT}{since or ''}", tag, _next_commit_number(prior_commits)
        )
        # Retain the commits that were just superseded until the next snapshot. Delete older
        # commits only if this instance wrote them.
        for stale_commit in set(prior_commits) - set(
            _get_active_commits(prior_commits)
        ):
            if stale_commit.name in self._written_here:
                (self.folder / stale_commit.path).remove()
                self._written_here.remove(stale_commit.name)
                self._by_tag.pop(stale_commit.tag, None)
        return commit

    def _settled(self) -> list[_Commit]:
        """Hide superseded commits, then expose active ones, completing any interrupted replace."""
        commits = self._commits()
        if not self.is_plainly_readable:
            return commits
        active_commits = set(_get_active_commits(commits))
        reconciled = [
            commit._replace(is_hidden=commit not in active_commits)
            for commit in commits
        ]
        for old, new in zip(commits, reconciled, strict=True):
            if old != new and not (self.folder / new.path).exists():
                (self.folder / old.path).move_to(self.folder / new.path)
        return reconciled


class StableTable(Table):
    """A table whose commit paths never change, so running scans survive the next replace.

    All commits are stored in the hidden folder and can only be read through this class.
    """

    is_plainly_readable = False

    def rewrite_newest(
        self, transform: Callable[[DataFrame], DataFrame], tag: str | None
    ) -> None:
        """Compact recent commits with ``transform``, from the oldest that meets ``GROWTH_FACTOR``.

        Each rewrite grows a row's commit by a constant factor, so write amplification is
        logarithmic and a large table is not fully rewritten until enough changes accumulate.
        """
        if self._tagged(tag) is None:
            commits = self._commits()
            active_commits = _get_active_commits(commits)
            sizes = [
                (self.folder / commit.path).total_size() for commit in active_commits
            ]
            candidates = (
                i
                for i, size in enumerate(sizes)
                if sum(sizes[i:]) >= GROWTH_FACTOR * size
            )
            start = next(candidates, len(active_commits) - 1)
            df = transform(self._load(active_commits[start:]))
            self._write_snapshot(
                df, tag, commits, start and active_commits[start - 1].number + 1
            )


def commit_order() -> Column:
    """Return a sort key for commit order. Only valid on rows directly from ``Table.read``."""
    folder = F.try_element_at(F.split("_metadata.file_path", "/"), F.lit(-2))
    number = F.regexp_extract(folder, f"^{COMMIT_NAME.pattern}", 2)
    return F.struct(
        F.concat(F.lit("0"), number).cast("bigint").alias("number"),
        folder.startswith(APPEND).alias("adds"),
    ).alias("commit")


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits not superseded by a later snapshot. The input must be sorted."""
    active_commits = []
    for commit in commits:
        while (
            active_commits
            and not commit.adds
            and active_commits[-1].number >= commit.since
        ):
            active_commits.pop()
        active_commits.append(commit)
    return active_commits


def _next_commit_number(commits: list[_Commit]) -> int:
    return commits[-1].number + 1 if commits else 1
