"""Test data builders and order-independent row comparison helpers."""

import io
import math
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from sitewarden.schemas import TABLE_SCHEMAS

LOADED_AT = datetime(2019, 6, 1)
NON_NULL_DEFAULTS = dict.fromkeys(("load_dt", "fetched_at", "landed_at"), LOADED_AT)


def fill_missing_columns(table: str, rows: Iterable[Mapping]) -> list[dict]:
    """Fill each row's missing columns with null or a default timestamp."""
    names = TABLE_SCHEMAS[table].names
    rows = list(rows)
    assert all(set(row) <= set(names) for row in rows)
    return [
        {name: row.get(name, NON_NULL_DEFAULTS.get(name)) for name in names}
        for row in rows
    ]


def write_table(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    arrow_table = pa.Table.from_pylist(
        fill_missing_columns(table, rows), to_arrow_schema(TABLE_SCHEMAS[table])
    )
    pq.write_table(arrow_table, folder / f"{table}.parquet")


def stored_rows(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def build_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_snapshot(office: str, dataset: str, day: int, content: str | None) -> dict:
    """Build a March 2020 landed archive with one recent member, or a corrupt one if no content."""
    shard = "" if dataset.startswith("accident") else "12"
    return {
        "file_path": f"{office}/enf_{dataset}_202003{day:02}.csv.zip",
        "file_bytes": (
            build_zip({f"enf_{dataset}{shard}.csv": content}) if content else b"cut off"
        ),
    }


def read_files_recursively(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def create_duckdb(folder: Path, **overrides: list[dict]) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB over a data folder's tables, with optional table overrides."""
    connection = duckdb.connect()
    for name, schema in TABLE_SCHEMAS.items():
        if name in overrides:
            connection.register(
                name, pa.Table.from_pylist(overrides[name], to_arrow_schema(schema))
            )
        else:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    return connection


@contextmanager
def stopping_at(
    target: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator:
    """Simulate a job crash on a matching call to ``method``, and assert that the block hits it."""
    original = getattr(target, method)

    def maybe_interrupt(*args, **kwargs):
        if when(*args):
            raise InterruptedError
        return original(*args, **kwargs)

    with patch.object(target, method, maybe_interrupt), pytest.raises(InterruptedError):
        yield


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def count_shuffled_rows(df: DataFrame, holding: str = "") -> int:
    """Run a DataFrame and count shuffled rows, optionally only in shuffles with column ``holding``."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        row_count = sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and holding in node.schema().catalogString():
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def assert_same_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-12
) -> None:
    """Assert rows match in any order, including duplicates, with a relative tolerance for floats."""
    actual = rows_of(df)
    expected = _sort_rows(map(tuple, expected))
    for left, right in zip(actual, expected, strict=False):
        matches = all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert matches, f"found {left}, expected {right}"
    assert len(actual) == len(expected)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance)
    points = [re.fullmatch(r"POINT \((\S+) (\S+)\)", str(value)) for value in (a, b)]
    if all(points):
        # Engines format exponents differently, but the parsed coordinates must match exactly.
        return [*map(float, points[0].groups())] == [*map(float, points[1].groups())]
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)
