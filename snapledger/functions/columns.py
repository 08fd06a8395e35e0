"""Helpers for building multi-column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_column_list(columns: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated SQL argument list."""
    return ", ".join(map(quoted, columns))


def string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares each column as a nullable string."""
    return ", ".join(f"{quoted(name)} string" for name in columns)


def record_struct(columns: Iterable[str]) -> Column:
    """Combine columns into a struct. Structs compare nulls as equal, so the result is a null-safe join key."""
    return expr(f"struct({sql_column_list(columns)})")


def record_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash that, unlike plain `xxhash64`, depends on which columns are null."""
    return expr(
        "xxhash64({})".format(
            ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in columns)
        )
    )


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap `column` to block predicate pushdown, which would duplicate the expression in every downstream filter."""
    return explode(array(column))
