"""Test that the approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

from sitewarden.queries import citations, inspections
from sitewarden.queries.statements import build_sql
from sitewarden.schemas import DATASET_SCHEMAS
from tests.support import create_duckdb, rows_of, stored_rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_sites_reached_within_error_bounds(spark, data_dir):
    cursor = create_duckdb(data_dir).execute(f"""
        SELECT site_state, year(open_date), list(address_key)
        FROM ({build_sql("addressed_inspection")})
        WHERE site_state IS NOT NULL AND open_date IS NOT NULL AND site_address <> '' GROUP BY ALL
    """)
    site_keys = {(state, year): keys for state, year, keys in cursor.fetchall()}
    actual = rows_of(inspections.approx_sites_reached(spark, str(data_dir)))
    assert [row[:2] for row in actual] == sorted(site_keys)
    for state, year, count, *estimates in actual:
        assert count == len(site_keys[state, year])
        for estimate, window_years in zip(estimates, (1, 5, 100), strict=True):
            distinct_keys = {
                key
                for lag in range(window_years)
                for key in site_keys.get((state, year - lag), ())
            }
            assert is_close(estimate, len(distinct_keys))


def test_approx_penalty_quantiles_within_error_bounds(spark, data_dir):
    cursor = create_duckdb(data_dir).execute(f"""
        SELECT section, viol_type, list(initial_penalty ORDER BY initial_penalty)
        FROM ({build_sql("coded_violation")})
        WHERE section IS NOT NULL AND initial_penalty > 0 GROUP BY ALL
    """)
    penalties = {
        (section, viol_type): values for section, viol_type, values in cursor.fetchall()
    }
    actual = rows_of(citations.approx_penalty_quantiles(spark, str(data_dir)))
    assert len(actual) == len(penalties)
    for section, viol_type, count, *estimates in actual:
        values = penalties[section, viol_type]
        assert count == len(values)
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * count
            assert bisect_right(values, estimate) >= (quantile - 0.01) * count


def test_approx_table_profile_within_error_bounds(spark, data_dir):
    tables = {name: stored_rows(data_dir, name) for name in DATASET_SCHEMAS}
    actual = rows_of(inspections.approx_table_profile(spark, str(data_dir)))
    assert len(actual) == sum(map(len, DATASET_SCHEMAS.values()))
    for table, column, *counts, estimate in actual:
        values = [row[column] for row in tables[table]]
        assert counts == [len(values), values.count(None), values.count("")]
        assert is_close(estimate, len(set(values) - {None}))
