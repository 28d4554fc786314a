"""Parquet tables with atomic commits.

Each write goes to its own partition, ``commit=<number>``, which becomes visible only after Spark
writes its ``_SUCCESS`` marker. A failed job therefore leaves earlier rows readable, and replaying
a commit number creates no duplicates. A table supports one writer at a time.

Data written by another application is never overwritten. Retrying its commit creates a directory
whose number has one more leading zero, and readers use the latest successful attempt.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from sitewarden.operators.joins import null_safe_anti_join
from sitewarden.operators.versions import get_latest_records
from sitewarden.schemas import BIGINT
from sitewarden.sources import filesystem

COMMIT_COLUMN = "commit"

_COMMIT_DIR_PATTERN = re.compile(f"{COMMIT_COLUMN}=([0-9]+)")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of commits. If ``schema`` is omitted, it is read from the files."""

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def commits(self, after: int = -1) -> list[int]:
        """List completed commits in ascending order, checking only those newer than ``after``."""
        return sorted(self._newest_first(after))

    def last_commits(self, limit: int = 1) -> list[int]:
        """Return the last ``limit`` entries of :meth:`commits` without checking older ones."""
        return sorted(islice(self._newest_first(), limit))

    def next_commit(self) -> int:
        """Return the number following the latest completed commit."""
        return max(self.last_commits(), default=0) + 1

    def folder_of(self, commit: int) -> str:
        """Return the directory containing a commit's files."""
        completed_retries = filter(
            self._is_finished, reversed(self._attempts(commit, first=1))
        )
        return next(completed_retries, self._folder(commit, 0))

    def all_folders(self, commits: Iterable[int]) -> list[str]:
        """Return the directories of all attempts at the given commits, using a single listing."""
        requested_commits = set(commits)
        return [
            folder for commit, folder in self._begun() if commit in requested_commits
        ]

    def append(
        self, df: DataFrame, commit: int | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` as the given commit, defaulting to the next commit number."""
        commit = self.next_commit() if commit is None else commit
        attempts = self._attempts(commit)
        removed, _ = filesystem.remove_owned_folders(self.spark, attempts[-1:])
        folder = self._folder(commit, len(attempts) - len(removed))
        filesystem.write_marked(df, folder, partition_by)

    def read_commits(self, commits: Sequence[int]) -> DataFrame:
        """Read the given commits, including the ``commit`` partition column."""
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            schema = StructType([*self.schema, StructField(COMMIT_COLUMN, BIGINT)])
            if not commits:
                return self.spark.createDataFrame([], schema).limit(0)
            return (
                reader.schema(schema)
                .parquet(*map(self.folder_of, commits))
                .select(schema.names)
            )
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return reader.parquet(*map(self.folder_of, commits))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_commits(self.commits()).drop(COMMIT_COLUMN)

    def _newest_first(self, after: int = -1) -> Iterator[int]:
        """Yield completed commits newest first, lazily: each completion check costs a request."""
        for commit, attempts in groupby(
            reversed(self._begun()), lambda attempt: attempt[0]
        ):
            if commit > after and any(
                self._is_finished(folder) for _, folder in attempts
            ):
                yield commit

    def _begun(self) -> list[tuple[int, str]]:
        """List the commit number and directory of every attempt, oldest first."""
        matches = map(
            _COMMIT_DIR_PATTERN.fullmatch,
            filesystem.list_entry_names(self.spark, self.path),
        )
        attempts = [
            (int(match[1]), f"{self.path}/{match[0]}") for match in matches if match
        ]
        return sorted(attempts, key=lambda attempt: (attempt[0], len(attempt[1])))

    def _folder(self, commit: int, attempt: int) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={'0' * attempt}{commit}"

    def _attempts(self, commit: int, first: int = 0) -> list[str]:
        folders = (self._folder(commit, attempt) for attempt in count(first))
        return list(takewhile(partial(filesystem.exists, self.spark), folders))

    def _is_finished(self, folder: str) -> bool:
        return filesystem.exists(self.spark, f"{folder}/_SUCCESS")


class KeyedTable:
    """A merge-on-read table with one row per key. Key matching is null-safe.

    An upsert writes only its own rows, and readers merge these changes with the base. After
    ``compact_every`` upserts, the changes are compacted into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self._bases = AppendTable(spark, f"{path}/base")
        self._changes = AppendTable(spark, f"{path}/changes")

    def last_commit(self) -> int | None:
        """Return the latest completed commit number, or None if there are no commits."""
        return max(
            self._bases.last_commits() + self._changes.last_commits(), default=None
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which must be unique by key."""
        self._bases.append(df, self._next_commit())

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Insert or replace the rows in ``df``, which must be unique by key."""
        commit = self._next_commit() if commit is None else commit
        self._changes.append(df, commit)
        _, change_commits = self._live_commits()
        if len(change_commits) >= self.compact_every:
            self._bases.append(self.read(), commit)

    def read_with_commit(self) -> DataFrame:
        """Read the current rows, each with the number of the ``commit`` that contains it."""
        base_commits, change_commits = self._live_commits()
        if not change_commits:
            return self._bases.read_commits(base_commits)
        changes_df = self._changes.read_commits(change_commits)
        if len(change_commits) > 1:
            changes_df = get_latest_records(changes_df, self.keys, COMMIT_COLUMN)
        if not base_commits:
            return changes_df
        return null_safe_anti_join(
            self._bases.read_commits(base_commits), changes_df, self.keys
        ).unionByName(changes_df)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.read_with_commit().drop(COMMIT_COLUMN)

    def superseded_folders(self) -> list[str]:
        """List directories that are no longer read and can be expired by external cleanup."""
        return [
            folder
            for table, live_commits in zip(
                (self._bases, self._changes), self._live_commits(), strict=True
            )
            for folder in table.all_folders(
                sorted(set(table.commits()) - set(live_commits))
            )
        ]

    def _next_commit(self) -> int:
        return (self.last_commit() or 0) + 1

    def _live_commits(self) -> tuple[list[int], list[int]]:
        base_commits = self._bases.last_commits()
        return base_commits, self._changes.commits(after=max(base_commits, default=-1))
