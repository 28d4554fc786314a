"""Publish the incremental inspections report.

A run reports the inspections numbered above the bookmark (a high-water mark). It writes the
location store, then the report, then the bookmark, which commits the run. An interrupted run is
safe to retry: it reads the same bookmark and writes no duplicate locations.

Each state has its own report and location store, and one bookmark per cutoff date, because a
bookmark for a later cutoff has skipped inspections that a run with an earlier cutoff must report.
"""

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from sitewarden.functions.common import or_zero
from sitewarden.jobs.location_store import (
    MAINTAIN_AT,
    append_new_locations,
    to_location_rows,
    location_store,
    compact_locations,
)
from sitewarden.plans.inspections import (
    Scope,
    filter_inspections_in_scope,
    filter_after_bookmark,
)
from sitewarden.plans.locations import filter_gazetteer_by_state, with_locations
from sitewarden.plans.reports import inspections_report
from sitewarden.schemas import BIGINT, DATE, INT, build_schema
from sitewarden.sources.commits import COMMIT_COLUMN, AppendTable
from sitewarden.sources.csv_files import publish_csv
from sitewarden.sources.tables import validate_inputs
from sitewarden.workspace import materialize_as_table

logger = logging.getLogger(__name__)

# Each run writes the bookmarks for all of its state's cutoffs. Only its own cutoff has a count.
BOOKMARK_SCHEMA = build_schema(opened_after=DATE, top=BIGINT, reported=BIGINT)


def state_folder(output_dir: str, state: str) -> str:
    """Return the directory for a state's reports and the data persisted between runs."""
    return f"{output_dir}/state={quote(state, safe='')}"


class ReportState:
    """Bookmarks and locations persisted in the output directory between runs for one scope."""

    def __init__(self, spark: SparkSession, output_dir: str, scope: Scope):
        self.scope = scope
        self.folder = state_folder(output_dir, scope.state)
        self.locations = location_store(spark, self.folder)
        self.bookmarks = AppendTable(spark, f"{self.folder}/bookmark", BOOKMARK_SCHEMA)

    def bookmark(self) -> int | None:
        """Return the highest inspection number reported by a completed run for this scope."""
        scope_bookmarks = self._last_bookmarks().filter(
            col("opened_after") == self.scope.opened_after
        )
        return next((row.top for row in scope_bookmarks.collect()), None)

    def finish_run(
        self, run_nr: int, reported: DataFrame, previous_bookmark: int | None
    ) -> None:
        """Advance this scope's bookmark past the reported inspections, preserving all others."""
        cutoff = lit(self.scope.opened_after)
        new_bookmark = greatest(
            F.max("activity_nr"), lit(previous_bookmark).cast(BIGINT)
        )
        other_bookmarks = self._last_bookmarks().filter(col("opened_after") != cutoff)
        retained_bookmarks = other_bookmarks.withColumn(
            "reported", lit(None).cast(BIGINT)
        )
        self.bookmarks.append(
            retained_bookmarks.union(reported.agg(cutoff, new_bookmark, count("*"))),
            run_nr,
        )

    def runs(self) -> DataFrame:
        """Return the state's completed runs with their counts and bookmark (``top``)."""
        completed_runs = self.bookmarks.read_commits(self.bookmarks.commits()).dropna(
            subset="reported"
        )
        location_counts = (
            self.locations.read().groupBy("run_nr").agg(count("*").alias("located"))
        )
        numbered_runs = completed_runs.withColumn(
            "run_nr", col(COMMIT_COLUMN).cast(INT)
        )
        site_state = lit(self.scope.state).alias("site_state")
        return numbered_runs.join(location_counts, "run_nr", "left").select(
            site_state, "opened_after", "run_nr", "reported", or_zero("located"), "top"
        )

    def _last_bookmarks(self) -> DataFrame:
        return self.bookmarks.read_commits(self.bookmarks.last_commits()).drop(
            COMMIT_COLUMN
        )


class InspectionsRun:
    """One run, as its three steps. :func:`publish_inspections_report` takes them in order."""

    def __init__(
        self,
        inspections: DataFrame,
        violations: DataFrame,
        gazetteer: DataFrame,
        output_dir: str,
        scope: Scope,
        append: bool = True,
    ):
        validate_inputs(
            inspection=inspections, violation=violations, gazetteer=gazetteer
        )
        self.state = ReportState(inspections.sparkSession, output_dir, scope)
        self.run_nr = self.state.bookmarks.next_commit()
        self.bookmark = self.state.bookmark()
        logger.info(
            "run %d for %s starts above %s", self.run_nr, scope.state, self.bookmark
        )

        candidates = (
            filter_after_bookmark(inspections, self.bookmark) if append else inspections
        )
        self.in_range = scope.number_ranges(candidates)
        self.violations = violations.filter(self.in_range)
        scoped_inspections = filter_inspections_in_scope(
            inspections.filter(self.in_range), scope
        )
        geocoded = with_locations(
            scoped_inspections, filter_gazetteer_by_state(gazetteer, scope.state)
        )
        self.reported = materialize_as_table(geocoded)

    def store_locations(self) -> None:
        """Append geocoded locations for inspections that are not yet in the location store."""
        append_new_locations(
            self.state.locations,
            to_location_rows(self.reported, self.run_nr),
            self.in_range,
        )

    def write_report(self) -> DataFrame:
        """Replace the state's CSV export ``inspections_report`` and return its rows."""
        report = inspections_report(self.reported, self.violations)
        return publish_csv(report, f"{self.state.folder}/inspections_report")

    def advance_bookmark(self) -> None:
        """Commit the run. The bookmark is unchanged if nothing was reported.

        Every few runs, this also compacts the location store to limit the number of files to read.
        """
        self.state.finish_run(self.run_nr, self.reported, self.bookmark)
        compact_locations(self.state.locations, MAINTAIN_AT)


def publish_inspections_report(
    inspections: DataFrame,
    violations: DataFrame,
    gazetteer: DataFrame,
    output_dir: str,
    scope: Scope,
    append: bool = True,
) -> DataFrame:
    """Run all three steps and return the report. Without ``append``, it covers the full scope."""
    run = InspectionsRun(inspections, violations, gazetteer, output_dir, scope, append)
    run.store_locations()
    report = run.write_report()
    run.advance_bookmark()
    return report
