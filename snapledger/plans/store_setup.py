"""Setup job that creates the ledger and migrates rows from existing tables."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.plans.ledger import Ledger
from snapledger.register import RECORD_COLUMNS
from snapledger.session import new_scratch_path
from snapledger.sources.tables import read_table


def set_up_ledger(spark: SparkSession, data_dir: str, root: str) -> Ledger:
    """Create the ledger at `root` from the two stored tables if it doesn't exist, and register its SQL views."""
    ledger = Ledger(spark, root)
    ledger.set_up(
        history=read_table(spark, data_dir, "stored_history"),
        first_seen=read_table(spark, data_dir, "stored_first_seen"),
    )
    ledger.create_views()
    return ledger


def store_setup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ledger setup twice to simulate a redeployment, then summarize the SQL views per load."""
    root = new_scratch_path(spark, "ledger")
    set_up_ledger(spark, data_dir, root)
    set_up_ledger(spark, data_dir, root)
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in RECORD_COLUMNS)
    empty_count_expr = " + ".join(f"int({column} <=> '')" for column in RECORD_COLUMNS)
    return spark.sql(f"""
        SELECT target, timestamp, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
               sum({null_count_expr}) AS null_values, sum({empty_count_expr}) AS empty_values
        FROM (SELECT 'history' AS target, * FROM register_history
              UNION ALL SELECT 'first_seen', * FROM register_first_seen)
        GROUP BY target, timestamp""")
