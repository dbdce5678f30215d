"""Tests for the error bounds and invariants of results that have no SQL equivalent."""

import numpy as np
import pytest

from phenorisk.equivalent_sql import build_statement
from phenorisk.queries.climate import climate_zones
from phenorisk.queries.traps import approx_trap_coverage
from tests.comparison import run_sql
from tests.tables import collect_sorted_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql_as_tuples(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_trap_coverage_is_within_tolerance_of_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT plot_id), count(DISTINCT plot_id) FILTER (moths > 0),
            count(DISTINCT municipality_id)
        FROM (
            SELECT *, unnest([strftime(capture_date, '%Y-%m'), strftime(capture_date, '%Y'), 'all']) AS period
            FROM captures JOIN plots USING (plot_id)
        )
        GROUP BY period ORDER BY period
    """
    for approx_row, exact_row in zip(
        collect_sorted_tuples(approx_trap_coverage(spark, data_dir)),
        run_sql_as_tuples(data_dir, exact_sql),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)
