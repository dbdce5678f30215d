"""Helpers for comparing results as multisets of rows, against each other or their equivalent SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from phenorisk import equivalent_sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over all Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_equivalent_sql(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, equivalent_sql.build_statement(query_name))


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_cols = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    float_cols = {
        name: table[name].cast("float32", safe=False)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | float_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles may differ in the ninth decimal."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        is_equal = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(actual_col.type):
            is_equal &= np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                rtol=1e-12,
                atol=1.01e-9,
            )
        else:
            is_equal &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatch_indices = np.flatnonzero(~is_equal)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, first in\n"
            f"{actual.take(mismatch_indices[:1]).to_pylist()}\n{expected.take(mismatch_indices[:1]).to_pylist()}"
        )
