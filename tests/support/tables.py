"""Helpers for creating, reading and comparing small test tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from snapledger.definitions import get_sql_definitions
from snapledger.functions.folders import folder_of
from snapledger.register import STORED_NAMES
from snapledger.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = [
        column.replace("`", "").split()
        for column in SCHEMAS.get(schema, schema).split(",")
    ]
    column_names = [name for name, _ in fields]
    rows = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    )


def make_df(spark, schema, rows):
    """Create a DataFrame. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet, using empty tables for any not provided."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_table_file(data_dir, table_name, rows):
    """Append one Parquet file to an input table stored as a directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def make_raw_row(date, **stored_values):
    """Build a raw table row from values keyed by their stored column names."""
    return {
        source: stored_values.get(stored) for source, stored in STORED_NAMES.items()
    } | folder_of(date)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert a DataFrame, or rows given as tuples or dicts, to a multiset for order-independent comparison."""
    if hasattr(rows, "toArrow"):
        rows = collect_dicts(rows)
    return Counter(
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected.most_common(3)}, missing: {missing.most_common(3)}"


def run_sql_definition(query_name, data_dir):
    """Run a query's SQL definition in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(get_sql_definitions()[query_name])).to_pylist()


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 9) if isinstance(value, float) else value
