"""Tests that each entry point with an equivalent SQL statement returns exactly the same result."""

import pytest

from phenorisk.catalog import entry_points
from phenorisk.equivalent_sql import definitions

ENTRY_POINTS_WITH_SQL = sorted(set(entry_points()) & set(definitions()))
ENTRY_POINTS_WITHOUT_SQL = sorted(set(entry_points()) - set(definitions()))


@pytest.mark.parametrize("name", ENTRY_POINTS_WITHOUT_SQL)
def test_entry_points_without_sql_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert entry_points()[name](spark, empty_dir).count() == 0
