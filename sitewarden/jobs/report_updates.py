"""Publish both reports as change feeds, capturing the changes that a bookmark would miss.

A ledger stores two digests per inspection: one of its source records and one of its report rows.
A run rebuilds the rows only if the source digest has changed, and publishes them only if the
result digest has too. Change detection relies on neither inspection numbers nor load times, so it
captures late-arriving records, in-place corrections and deletes.

A run writes its updates and then its ledger entries, which commit the run. An interrupted run is
safe to retry. Each state has its own feeds and ledgers.
"""

import logging
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from sitewarden.jobs.inspections_report import state_folder
from sitewarden.operators.digests import (
    DIGEST_TYPE,
    compute_digest,
    compute_digests_by_key,
)
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import build_key_range_filter
from sitewarden.plans.inspections import (
    Scope,
    filter_by_inspections,
    filter_inspections_in_scope,
)
from sitewarden.plans.locations import with_locations
from sitewarden.plans.reports import inspections_report, violations_report
from sitewarden.schemas import CITATION_KEY, INT
from sitewarden.sources.commits import COMMIT_COLUMN, AppendTable, KeyedTable
from sitewarden.sources.tables import InputError, validate_inputs
from sitewarden.workspace import materialize_measuring, staging_area

logger = logging.getLogger(__name__)

KEY = "activity_nr"


class ReportFeed:
    """Change feed for a state's ``violations`` or ``inspections`` report, with one batch per run.

    Changes are tracked per inspection. An ``added`` or ``changed`` inspection is emitted with all
    its rows, which replace any earlier ones. A ``removed`` inspection is emitted as a single
    tombstone row of nulls.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, state: str, report_name: str
    ):
        state_dir = state_folder(output_dir, state)
        self._spark = spark
        self._updates = AppendTable(spark, f"{state_dir}/{report_name}_updates")
        self._ledger = KeyedTable(spark, f"{state_dir}/{report_name}_ledger", [KEY])

    def last_run(self) -> int:
        """Return the 1-based number of the last completed run, or 0 if there is none."""
        return self._ledger.last_commit() or 0

    def updates(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Return the rows published by completed runs in the range ``(after, through]``.

        Rows have ``run_nr``, ``change_type`` and the report's schema as of the last of those runs.
        """
        end_run = self.last_run() if through is None else min(through, self.last_run())
        if end_run < 1:
            raise InputError(f"{self._updates.path} has no finished run")
        schema = self._updates.read_commits([end_run]).drop(COMMIT_COLUMN).schema
        table = AppendTable(self._spark, self._updates.path, schema)
        changes = table.read_commits(range(max(after, 0) + 1, end_run + 1))
        return changes.select(col(COMMIT_COLUMN).cast(INT).alias("run_nr"), "*").drop(
            COMMIT_COLUMN
        )

    def report(self, run_nr: int | None = None) -> DataFrame:
        """Reconstruct the full report as of ``run_nr``, which defaults to the latest run."""
        updates = self.updates(through=run_nr)
        latest_run_per_key = updates.groupBy(KEY).agg(F.max("run_nr").alias("run_nr"))
        upserts = updates.filter(col("change_type") != "removed")
        snapshot = lookup_join(
            upserts, latest_run_per_key, [KEY, "run_nr"], "left_semi"
        )
        return snapshot.drop("run_nr", "change_type")

    def refresh(
        self,
        scope: Scope,
        records: Sequence[DataFrame],
        lookup: DataFrame,
        build: Callable[..., DataFrame],
    ) -> DataFrame:
        """Run one incremental refresh and return its updates.

        ``records`` holds the inspections, followed by other tables keyed by inspection number.
        ``build`` receives the same tables, filtered to a subset of inspections, and returns their
        report rows. It may also depend on ``lookup`` and the scope; if either changes, all rows
        are rebuilt.
        """
        run_nr = self.last_run() + 1
        scope_range_filter = scope.number_ranges(records[0])
        candidate_keys = records[0].filter(scope.holds()).select(KEY).distinct()
        source_digests = compute_digests_by_key(
            KEY, [df.filter(scope_range_filter) for df in records], "source"
        )
        shared_digest = lit(
            str(compute_digest([lookup]) + zlib.crc32(repr(scope).encode()))
        ).cast(DIGEST_TYPE)
        source_digests = filter_by_inspections(
            source_digests, candidate_keys
        ).withColumn("source", col("source") + shared_digest)

        with staging_area(self._spark, "updates") as stage:
            stale_entries, stale_count = materialize_measuring(
                self._due(source_digests), count("*"), keep=stage
            )
            logger.info(
                "run %d of %s rebuilds %d inspections",
                run_nr,
                self._updates.path,
                stale_count,
            )
            stale_range_filter = build_key_range_filter(stale_entries, KEY)
            # Computed twice, not staged: with narratives, the output can be far larger than its input.
            rebuilt_rows = build(
                *[
                    filter_by_inspections(df.filter(stale_range_filter), stale_entries)
                    for df in records
                ]
            )
            ledger_entries = stage(
                stale_entries.join(
                    compute_digests_by_key(KEY, [rebuilt_rows], "result"), KEY, "left"
                )
            )
            self._updates.append(
                _to_change_records(rebuilt_rows, ledger_entries), run_nr
            )
            self._ledger.upsert(ledger_entries.select(KEY, "source", "result"), run_nr)
        return self.updates(after=run_nr - 1)

    def _due(self, source_digests: DataFrame) -> DataFrame:
        """Return inspections whose ``source`` digest differs from the ledger's.

        The ``published`` column holds the previous result digest.
        """
        empty_ledger = source_digests.limit(0).withColumn("result", col("source"))
        stored_digests = (
            self._ledger.read() if self.last_run() else empty_ledger
        ).select(KEY, col("source").alias("known"), col("result").alias("published"))
        joined = source_digests.join(stored_digests, KEY, "full")
        return joined.filter(~col("source").eqNullSafe(col("known"))).drop("known")


def _to_change_records(rebuilt_rows: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    change_type = (
        when(col("result").eqNullSafe(col("published")), "unchanged")
        .when(col("published").isNull(), "added")
        .when(col("result").isNull(), "removed")
        .otherwise("changed")
    )
    changes = ledger_entries.select(change_type.alias("change_type"), KEY)
    tombstones = changes.filter(col("change_type") == "removed")
    # The null-safe filter keeps this an outer join, which never broadcasts the report's rows.
    has_changed = ~col("change_type").eqNullSafe("unchanged")
    upserts = lookup_join(rebuilt_rows, changes, KEY).filter(has_changed)
    return tombstones.unionByName(upserts, allowMissingColumns=True)


def update_inspections_report(
    inspections: DataFrame,
    violations: DataFrame,
    gazetteer: DataFrame,
    output_dir: str,
    scope: Scope,
) -> DataFrame:
    """Publish and return the changes to a state's full inspections report."""
    validate_inputs(inspection=inspections, violation=violations, gazetteer=gazetteer)

    def build_report(inspection_versions: DataFrame, citations: DataFrame) -> DataFrame:
        geocoded = with_locations(
            filter_inspections_in_scope(inspection_versions, scope), gazetteer
        )
        return inspections_report(
            geocoded, citations, inspection_versions.select(KEY).distinct()
        )

    feed = ReportFeed(inspections.sparkSession, output_dir, scope.state, "inspections")
    citation_penalties = violations.select(*CITATION_KEY, "current_penalty")
    return feed.refresh(
        scope, [inspections, citation_penalties], gazetteer, build_report
    )


def update_violations_report(
    inspections: DataFrame,
    violations: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    scope: Scope,
) -> DataFrame:
    """Publish and return the changes to a state's violations report.

    Narratives are assembled, and codes rewritten, only for inspections whose records have changed.
    """
    validate_inputs(
        inspection=inspections, violation=violations, violation_gen_duty_std=lines
    )
    validate_inputs(standards=catalog)

    def build_report(*records: DataFrame) -> DataFrame:
        return violations_report(*records, catalog, scope)

    feed = ReportFeed(inspections.sparkSession, output_dir, scope.state, "violations")
    return feed.refresh(scope, [inspections, violations, lines], catalog, build_report)
