"""Parameters for the named queries, passed to plans and jobs as arguments."""

from datetime import date

from sitewarden.plans.inspections import Scope
from sitewarden.plans.state_rules import StateSite

RUN_DATE = date(2020, 3, 1)
PREVIOUS_RUN_DATE = date(2020, 2, 29)
CATCH_UP_DATES = (date(2020, 2, 28), PREVIOUS_RUN_DATE, RUN_DATE)

SCOPE = Scope(state="OR", opened_after=date(2019, 1, 1))
SCOPES = (SCOPE, Scope(state="CA", opened_after=date(2019, 1, 1), code_prefix="SR "))
RANGES_PER_LOAD = 4

INDEX_URL = "https://example.org/rules"
STATE_SITE = StateSite("https://state.example.org/rules/division-{}.aspx")

# As-of dates for replaying earlier runs of the inspections report.
EARLIER_REPORT_DAY = date(2019, 10, 1)
RECOVERY_DRILL_DAYS = (date(2019, 7, 1), date(2019, 11, 1))

# Exclusive fetch date cutoff for the pages of an earlier catalog refresh.
EARLIER_CATALOG_DAY = date(2020, 1, 1)

# The first month of the location backfill, and the month before which it pauses for compaction.
FIRST_LOCATION_MONTH = date(2019, 1, 1)
MAINTENANCE_MONTH = date(2019, 10, 1)

SEARCH_TERMS = ("guardrail", "harness", "skylight")

# Training cutoffs: inspection open date (inclusive) and citation publication date (exclusive).
INSPECTIONS_TRAINED_THROUGH = date(2019, 1, 1)
CITATIONS_TRAINED_BEFORE = date(2019, 7, 1)
