"""Upserts into stored tables, with a cost that scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from snapledger.sources.store import Transaction, Store

MAX_PARTS = 64


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table: batches are appended on write and reconciled by `merge` on read.

    All parts are compacted into one once the appended batches match the first part's size or `MAX_PARTS` is reached.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, store: Store | Transaction) -> DataFrame:
        df = store.read(self.name)
        return self.merge(df) if len(store.parts(self.name)) > 1 else df

    def upsert(self, txn: Transaction, batch: DataFrame) -> DataFrame:
        """Upsert a batch and return the written rows. Rows within the batch must not supersede each other."""
        row_counts = [part.rows for part in txn.parts(self.name)]
        if row_counts and (
            len(row_counts) >= MAX_PARTS or sum(row_counts[1:]) >= row_counts[0]
        ):
            txn.replace(self.name, self.read(txn))
        return txn.read(self.name, [txn.append(self.name, batch)])


class KeyedTable:
    """A table with one row per key and last-write-wins updates and deletes."""

    def __init__(self, name: str, schema: str, key_columns: Sequence[str]):
        self.name = name
        self._schema = schema
        self._keys = key_columns
        self._versions = MergedTable(name, self._newest_versions)

    def create(self, txn: Transaction) -> None:
        txn.create(self.name, f"{self._schema}, _version bigint, _deleted boolean")

    def read(self, store: Store | Transaction) -> DataFrame:
        return (
            self._versions.read(store)
            .filter("NOT _deleted")
            .drop("_version", "_deleted")
        )

    def upsert(
        self, txn: Transaction, updates: DataFrame, delete_where: str = "false"
    ) -> DataFrame:
        """Upsert and return `updates`, whose keys must be unique. Rows matching `delete_where` become tombstones."""
        versioned = updates.selectExpr(
            "*", f"{txn.version}L AS _version", f"({delete_where}) AS _deleted"
        )
        return self._versions.upsert(txn, versioned).drop("_version", "_deleted")

    def _newest_versions(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_version"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter("_age = 1 AND NOT _deleted")
            .drop("_age")
        )
