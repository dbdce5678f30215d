"""Helpers for building small input tables. Rows are dicts or tuples of the leading columns; omitted columns are null."""

import json
from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from phenorisk.sources.schemas import TABLE_SCHEMAS, get_schema_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), get_schema_ddl(table_name)
    )


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        append_input_file(str(data_dir), table_name, tables.get(table_name, ()))
    return str(data_dir)


def append_input_file(
    data_dir: str, table_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    temp_path = table_dir / ".landing"
    final_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), temp_path)
    temp_path.rename(final_path)


def day(day_number: int) -> date:
    """Return the given day of May 2025. Values outside 1-31 roll over into earlier or later months."""
    return date(2025, 4, 30) + timedelta(day_number)


def build_station_response(*readings: tuple) -> str:
    """Build a JSON station response from ``(parameter, statistic, date, value)`` tuples."""
    fields = ("parametro", "funcion_agregacion", "fecha", "valor")
    return json.dumps(
        {"datos": [dict(zip(fields, reading)) for reading in readings]}, default=str
    )


def build_forecast_day(
    forecast_date: date, high: float | None = 24, low: float | None = 10, **extra_fields
) -> dict:
    return {
        "fecha": f"{forecast_date}T00:00:00",
        "temperatura": {"maxima": high, "minima": low, "dato": []},
        **extra_fields,
    }


def build_forecast_response(*days: dict) -> str:
    return json.dumps([{"prediccion": {"dia": days}}])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    columns = columns or tuple(df.columns)
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, order: str) -> list:
    """Collect the values of ``column``, sorted by the ``order`` column."""
    return [value for _, value in collect_sorted_tuples(df, order, column)]
