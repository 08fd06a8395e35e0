"""Insert-only merge of a batch into the first-seen table under either null-matching rule, leaving history unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from snapledger.operators.first_seen import NullRule
from snapledger.operators.mapping import apply_mapping, stamp_load_time
from snapledger.plans.daily_load import QUERY_LOAD_TIME
from snapledger.plans.ledger import FIRST_SEEN, Ledger
from snapledger.register import RECORD_COLUMNS, STORED_NAMES, Profile
from snapledger.session import new_scratch_path
from snapledger.sources.tables import read_table, table_path


def merge_into_first_seen(ledger: Ledger, batch: DataFrame) -> DataFrame:
    """Insert new records from `batch` (stored columns and `timestamp`) into first-seen and return the inserted rows."""
    with ledger.change() as change:
        inserted_part = ledger.append_first_seen(change, batch, batch.count())
    return ledger.read(FIRST_SEEN, [inserted_part])


def insert_if_absent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full register into the stored first-seen table and count inserts per null rule and record."""
    batch = stamp_load_time(
        apply_mapping(read_table(spark, data_dir, "registry_raw"), STORED_NAMES),
        QUERY_LOAD_TIME,
    )

    def merge_with_null_rule(null_rule: NullRule) -> DataFrame:
        ledger = Ledger(
            spark, new_scratch_path(spark, "ledger"), Profile(nulls=null_rule)
        )
        ledger.attach(first_seen=table_path(data_dir, "stored_first_seen"))
        return merge_into_first_seen(ledger, batch).withColumn(
            "null_rule", lit(null_rule)
        )

    inserted = merge_with_null_rule("equal").union(merge_with_null_rule("distinct"))
    return inserted.groupBy("null_rule", *RECORD_COLUMNS).agg(
        expr("count(*) AS inserted_rows")
    )
