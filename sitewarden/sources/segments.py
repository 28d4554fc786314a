"""An append-only table that supports small-file compaction during concurrent reads.

Each append has a sequence number, and a segment is a folder holding a contiguous range of appends.
A segment is committed once Spark writes its ``_SUCCESS`` marker, and then supersedes all segments
within its range. Compaction is therefore atomic and has no effect if interrupted.
"""

import itertools
import re
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitewarden.operators.keys import build_key_range_filter
from sitewarden.sources import filesystem

_SEGMENT_PATTERN = re.compile("appends-([0-9]+)-([0-9]+)-[0-9a-f]{8}")


class Segment(NamedTuple):
    """A ``folder`` containing the rows of appends ``first`` through ``last``."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class SegmentedTable:
    """A table that is sorted by an integer ``key`` on compaction. Supports one writer at a time.

    Segments of at least ``file_bytes`` are full and never rewritten, so compaction cost does not
    grow with the table's history.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    file_bytes: int = 128 << 20

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first, without accessing superseded ones.

        Together they contain each committed append exactly once.
        """
        active_segments = []
        for segment in sorted(self._begun(), key=lambda seg: (-seg.last, seg.first)):
            is_superseded = (
                active_segments and segment.last >= active_segments[-1].first
            )
            if not is_superseded and filesystem.exists(
                self.spark, f"{segment.folder}/_SUCCESS"
            ):
                active_segments.append(segment)
        return active_segments[::-1]

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self.segments())

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows with a key in ``keys_df``, pruning large tables by range."""
        if filesystem.get_total_bytes(self.spark, self.path) <= self.file_bytes:
            return self.read()
        return self.read().filter(build_key_range_filter(keys_df, self.key))

    def append(self, df: DataFrame) -> None:
        """Append rows as a new segment, rebalancing to avoid small files."""
        append_id = max((segment.last for segment in self.segments()), default=0) + 1
        self._write(
            df.select(self.schema.names).hint("rebalance"), append_id, append_id
        )

    def compact(self, min_segments: int = 2) -> None:
        """Compact each run of at least ``min_segments`` consecutive segments that are not full."""
        sizes = {
            seg: filesystem.get_total_bytes(self.spark, seg.folder)
            for seg in self.segments()
        }
        for is_full, group in itertools.groupby(
            sizes, lambda seg: sizes[seg] >= self.file_bytes
        ):
            segments = list(group)
            if not is_full and len(segments) >= max(min_segments, 2):
                num_files = max(sum(map(sizes.get, segments)) // self.file_bytes, 1)
                df = self._read(segments).repartitionByRange(num_files, self.key)
                self._write(
                    df.sortWithinPartitions(self.key),
                    segments[0].first,
                    segments[-1].last,
                )

    def superseded_folders(self) -> list[str]:
        """Return superseded segment folders, committed or not, excluding in-progress writes."""
        active_segments = self.segments()
        return sorted(
            segment.folder
            for segment in set(self._begun()) - set(active_segments)
            if any(
                active.first <= segment.first and segment.last <= active.last
                for active in active_segments
            )
        )

    def _begun(self) -> list[Segment]:
        matches = filter(
            None,
            map(
                _SEGMENT_PATTERN.fullmatch,
                filesystem.list_entry_names(self.spark, self.path),
            ),
        )
        return [
            Segment(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _read(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *[seg.folder for seg in segments]
        )

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        name = f"appends-{first:08}-{last:08}-{uuid.uuid4().hex[:8]}"
        filesystem.write_marked(df, f"{self.path}/{name}")
