"""Reference implementations of the archive jobs using ``zipfile``, ``csv`` and plain loops."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal

from sitewarden.schemas import DATASET_SCHEMAS

RUN_DATE = date(2020, 3, 1)
DAY = timedelta(days=1)
FIRST_RECENT_SHARD = {"inspection": 3, "violation_event": 8, "violation": 11}


def parse_field(value, data_type):
    """Strictly parse a field as ``data_type``, raising ValueError if it is malformed."""
    if not value or data_type == "string":
        return value or None
    if data_type in ("int", "bigint") and re.fullmatch("-?[0-9]+", value):
        limit = 2**31 if data_type == "int" else 2**63
        if -limit <= int(value) < limit:
            return int(value)
    if data_type == "decimal(12,2)" and re.fullmatch(
        r"-?0*[0-9]{1,10}(\.[0-9]{1,2})?", value
    ):
        return Decimal(value)
    if data_type == "date" and str(date.fromisoformat(value)) == value:
        return date.fromisoformat(value)
    if (
        data_type == "timestamp_ntz"
        and str(datetime.fromisoformat(value))[:19] == value
    ):
        return datetime.fromisoformat(value)
    raise ValueError(value)


@dataclass
class Member:
    name: str
    size: int
    is_data: bool = False
    shard: int | None = None
    recent: bool = False
    header: list = field(default_factory=list)
    good: list = field(default_factory=list)
    bad: list = field(default_factory=list)


def read_member(dataset, name, content):
    shard_pattern = "" if dataset.startswith("accident") else "[0-9]+"
    match = re.fullmatch(rf"enf_{dataset}({shard_pattern})\.csv", name)
    if not match:
        return Member(name, len(content))
    shard = int(match[1]) if match[1] else None
    member = Member(
        name,
        len(content),
        True,
        shard,
        (shard or 0) >= FIRST_RECENT_SHARD.get(dataset, 0),
    )
    records = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    member.header = next(records, [])
    column_types = {
        column.name: column.dataType.simpleString()
        for column in DATASET_SCHEMAS[dataset]
    }
    for record_number, fields in enumerate(records, start=1):
        if len(fields) != len(member.header):
            member.bad.append((record_number, "field_count", None, None))
            continue
        row = {}
        try:
            for column, value in zip(member.header, fields, strict=True):
                row[column] = parse_field(value, column_types.get(column, "string"))
            member.good.append(row)
        except ValueError:
            member.bad.append((record_number, "bad_value", column, value))
    return member


def read_archive(dataset, content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return [
        read_member(dataset, entry.filename, archive.read(entry))
        for entry in archive.infolist()
    ]


def counts(members):
    return (
        len(members),
        sum(len(m.good) for m in members),
        sum(len(m.bad) for m in members),
    )


def get_declared_values(dataset, row):
    return tuple(row.get(name) for name in DATASET_SCHEMAS[dataset].names)


def format_extra_fields(dataset, row):
    extra_columns = sorted({*row} - {*DATASET_SCHEMAS[dataset].names})
    return (
        "|".join(f"{name}={row[name]}" for name in extra_columns if row[name]) or None
    )


class ArchiveQueryOracle:
    """Test oracle with one method per named query, each producing that query's expected rows."""

    def __init__(self, rows):
        self.folders = {row["file_path"].rpartition("/")[0] for row in rows}
        self.archives, self.paths = {}, {}
        for row in rows:
            folder, _, name = row["file_path"].rpartition("/")
            match = re.fullmatch(r"enf_(.*)_([0-9]{8})\.csv\.zip", name)
            if match and match[1] in DATASET_SCHEMAS:
                try:
                    key = folder, match[1], date.fromisoformat(match[2])
                except ValueError:
                    continue
                self.archives[key] = read_archive(match[1], row["file_bytes"])
                self.paths[key] = row["file_path"]

    def chosen(self, run_date=RUN_DATE):
        for folder in self.folders:
            for dataset in DATASET_SCHEMAS:
                available_dates = [
                    d
                    for d in (run_date, run_date - DAY)
                    if (folder, dataset, d) in self.paths
                ]
                snapshot_date = max(available_dates, default=None)
                yield folder, dataset, snapshot_date, self.archives.get(
                    (folder, dataset, snapshot_date)
                )

    def members(self):
        for folder, dataset, _, members in self.chosen():
            for member in members or ():
                yield folder, dataset, member

    def good_rows(self, target_dataset, full_history=False):
        for folder, dataset, member in self.members():
            if dataset == target_dataset and (member.recent or full_history):
                for row in member.good:
                    yield folder, member.shard, row

    def archive_members(self):
        return [
            (f, d, m.name, m.size, m.is_data, m.shard, m.recent)
            for f, d, m in self.members()
        ]

    def quarantine_archive_records(self):
        return [(f, d, m.name, *error) for f, d, m in self.members() for error in m.bad]

    def archive_schema_drift(self):
        for folder, dataset, member in self.members():
            actual, expected = member.header, DATASET_SCHEMAS[dataset].names
            if member.is_data and actual != expected:
                added = ",".join(sorted({*actual} - {*expected})) or None
                missing = ",".join(sorted({*expected} - {*actual})) or None
                is_reordered = [n for n in actual if n in expected] != [
                    n for n in expected if n in actual
                ]
                yield folder, dataset, member.name, added, missing, is_reordered

    def load_archive_inspections(self):
        for folder, shard, row in self.good_rows("inspection"):
            yield folder, shard, *get_declared_values(
                "inspection", row
            ), format_extra_fields("inspection", row)

    def consolidate_snapshots(self, run_date=RUN_DATE):
        for folder, dataset, snapshot_date, members in self.chosen(run_date):
            status = (
                "missing"
                if not snapshot_date
                else "unreadable" if members is None else "loaded"
            )
            yield folder, dataset, status, snapshot_date, *counts(
                [m for m in members or () if m.recent]
            )

    def consolidate_full_history(self):
        rows = self.good_rows("violation", full_history=True)
        return [
            (folder, shard, *get_declared_values("violation", row))
            for folder, shard, row in rows
        ]

    def consolidate_next_day(self, nights=2):
        table_states = {
            (folder, name): ("absent", None, 0)
            for folder in self.folders
            for name in DATASET_SCHEMAS
        }
        for days_ago in reversed(range(nights)):
            run_date = RUN_DATE - days_ago * DAY
            freshness = "stale" if days_ago else "refreshed"
            for (
                folder,
                dataset,
                status,
                snapshot_date,
                _,
                row_count,
                _,
            ) in self.consolidate_snapshots(run_date):
                if status == "loaded":
                    table_states[folder, dataset] = freshness, snapshot_date, row_count
        return [(*key, *value) for key, value in table_states.items()]

    def consolidate_and_vacuum(self):
        return [(*row, row[-1]) for row in self.consolidate_next_day(nights=3)]

    def snapshot_changes(self):
        for folder in self.folders:
            snapshot_dates = RUN_DATE - DAY, RUN_DATE
            snapshots = [
                self.archives.get((folder, "inspection", day)) for day in snapshot_dates
            ]
            records_by_key = defaultdict(lambda: (set(), set()))
            for snapshot_index, members in enumerate(
                () if None in snapshots else snapshots
            ):
                for row in (row for member in members for row in member.good):
                    records_by_key[row.get("activity_nr")][snapshot_index].add(
                        get_declared_values("inspection", row)[:-1]
                    )
            for activity_nr, (old, new) in records_by_key.items():
                if activity_nr is not None and old != new:
                    change_type = (
                        "added" if not old else "removed" if not new else "changed"
                    )
                    yield folder, activity_nr, change_type, len(old), len(new)

    def stream_archive_ingest(self):
        for key, members in self.archives.items():
            status = "unreadable" if members is None else "loaded"
            data_members = [member for member in members or () if member.is_data]
            yield self.paths[key], *key[1:], status, *counts(data_members)
