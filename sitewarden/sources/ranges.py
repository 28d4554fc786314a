"""Streaming job state that is read and overwritten by integer key range."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, substring_index, xxhash64
from pyspark.sql.types import StructType

from sitewarden.operators.joins import lookup_join
from sitewarden.schemas import BIGINT, TEXT, build_schema
from sitewarden.sources.commits import COMMIT_COLUMN, AppendTable

_INDEX_SCHEMA = build_schema(key_range=BIGINT, file=TEXT)

# Retain the latest state and the previous one, which is needed to replay the last batch.
RETAINED_STATE_VERSIONS = 2


class RangePartitionedState:
    """A state store partitioned by key range, so each batch reads only the ranges it needs.

    Each range spans ``width`` keys. A batch reads the affected ranges and rewrites them with its
    new rows. Every range therefore stays compacted in the files of a single batch, tracked by an
    index. The cost of a batch depends on its own keys rather than on earlier batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str, width=1024
    ):
        self._rows = AppendTable(spark, f"{path}/rows", schema)
        self._index = AppendTable(spark, f"{path}/index", _INDEX_SCHEMA)
        self._key = key
        self._width = width

    def around(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the state prior to ``batch_id`` for every key range present in ``batch_df``."""
        ranges_df = batch_df.select(self._range()).distinct()
        index_df = self._index_before(batch_id).join(
            ranges_df, "key_range", "left_semi"
        )
        files = index_df.select("file").distinct().collect() if batch_id else []
        if not files:
            return self._rows.read_commits([]).drop(COMMIT_COLUMN)
        stored_df = self._read(*[f"{self._rows.path}/{file}" for (file,) in files])
        keyed_df = stored_df.select("*", self._range(), _relative_file_path())
        return lookup_join(keyed_df, index_df, _INDEX_SCHEMA.names, "left_semi").drop(
            *_INDEX_SCHEMA.names
        )

    def replace_ranges(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite every key range present in ``df`` and return the rows as stored."""
        partitioned_df = df.repartitionByRange(self._key, xxhash64(*df.columns))
        self._rows.append(partitioned_df.sortWithinPartitions(self._key), batch_id)
        stored_df = self._read(self._rows.folder_of(batch_id))
        new_index_df = stored_df.select(self._range(), _relative_file_path()).distinct()
        unchanged_index_df = self._index_before(batch_id).join(
            new_index_df, "key_range", "left_anti"
        )
        self._index.append(
            unchanged_index_df.union(new_index_df).hint("rebalance"), batch_id
        )
        return stored_df

    def _read(self, *paths: str) -> DataFrame:
        return self._rows.spark.read.schema(self._rows.schema).parquet(*paths)

    def _index_before(self, batch_id: int) -> DataFrame:
        """Read the previous batch's index, so a replay always starts from the same state."""
        return self._index.read_commits(range(batch_id)[-1:]).drop(COMMIT_COLUMN)

    def _range(self) -> Column:
        return call_function("div", col(self._key), lit(self._width)).alias("key_range")


def list_superseded_ranges(spark: SparkSession, path: str) -> list[str]:
    """List the :class:`RangePartitionedState` folders that no new batch or replay will read.

    Safe to call while the job runs: the oldest retained commit and all later ones are excluded.
    """
    data_table = AppendTable(spark, f"{path}/rows")
    index_table = AppendTable(spark, f"{path}/index", _INDEX_SCHEMA)
    retained_commits = index_table.last_commits(RETAINED_STATE_VERSIONS)
    oldest_retained = min(retained_commits, default=0)
    referenced_df = (
        index_table.read_commits(retained_commits)
        .select(substring_index("file", "/", 1))
        .distinct()
    )
    referenced_folders = {
        f"{data_table.path}/{name}" for (name,) in referenced_df.collect()
    }
    candidates = [
        table.all_folders([commit])
        for table in (index_table, data_table)
        for commit in table.commits()
        if commit < oldest_retained
    ]
    return [
        folder
        for folders in candidates
        if referenced_folders.isdisjoint(folders)
        for folder in folders
    ]


def _relative_file_path() -> Column:
    return substring_index("_metadata.file_path", "/", -2).alias("file")
