"""Reference implementations of the named queries in plain DuckDB SQL over the input tables.

The statements are in the `sql` directory of each query's package. They favor clarity over performance, and the tests
compare the output of the Spark jobs against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def get_sql_definitions() -> dict[str, str]:
    """Return a self-contained statement for each query that can be expressed in SQL, keyed by query name."""
    shared_views_sql = (_PACKAGE_DIR / "sql" / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return {
        path.stem: f"{shared_views_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
