"""Parquet tables with atomic multi-table commits.

Spark writes each batch of rows to a new folder, called a part. A numbered commit file then records the manifest of
each table's parts. Readers use the latest commit file, so they see all of a transaction or none of it, and a failed
job leaves only unreferenced parts. Nothing is overwritten or deleted. A store supports one writer at a time.
"""

import bisect
import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from snapledger.functions.columns import quoted
from snapledger.sources.folder import Folder

SMALL_PART_ROWS = 1_000_000
MAX_SMALL_PARTS = 64


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this transaction's writes are visible, and it is safe to retry."""


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files and the metrics collected while writing it. Paths outside the store are URIs."""

    path: str
    rows: int
    measures: dict[str, Any] = field(default_factory=dict)


class _Tables:
    """A snapshot of the tables in one commit's manifest."""

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self._listing = manifest

    @property
    def marks(self) -> dict[str, Any]:
        """Small metadata values committed with the tables, such as the last batch applied by a stream."""
        return self._listing["marks"]

    def has(self, table: str) -> bool:
        return table in self._listing["tables"]

    def parts(self, table: str) -> list[Part]:
        return [Part(**part) for part in self._listing["tables"][table]["parts"]]

    def read(self, table: str, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read a table, or only the given parts. Later commits don't affect the result."""
        schema = self._listing["tables"][table]["schema"]
        selected_parts = self.parts(table) if parts is None else parts
        paths = [
            part.path if ":" in part.path else f"{self.root}/{part.path}"
            for part in selected_parts
            if part.rows
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(_Tables):
    """A set of writes that commit atomically. A transaction reads its own writes.

    `measures` maps metric names to SQL aggregates, which are evaluated during the write and stored with the part.
    """

    def create(self, table: str, schema: str) -> None:
        """Create an empty table if it doesn't exist."""
        self._listing["tables"].setdefault(table, {"schema": schema, "parts": []})

    def link(self, table: str, part: Part) -> None:
        """Register an existing part with a table, unless the part is empty."""
        if part.rows:
            self._listing["tables"][table]["parts"].append(asdict(part))

    def append(self, table: str, rows: DataFrame, **measures: str) -> Part:
        """Append rows to a table, creating it with their schema if it doesn't exist."""
        self.create(
            table, ", ".join(f"{quoted(name)} {dtype}" for name, dtype in rows.dtypes)
        )
        path, metrics = self._write(table, rows, {"rows": "count(*)", **measures})
        part = Part(path, metrics.pop("rows"), metrics)
        self.link(table, part)
        return part

    def append_split(
        self, tables: Sequence[str], rows: DataFrame, **measures: str
    ) -> list[Part]:
        """Append each row to the existing table named in its `target` column, in a single pass."""
        count_exprs = {table: f"count_if(target = '{table}')" for table in tables}
        path, metrics = self._write(
            tables[0], rows, count_exprs | measures, partition_by=["target"]
        )
        shared_metrics = {name: metrics[name] for name in measures}
        parts = [
            Part(f"{path}/target={table}", metrics[table], shared_metrics)
            for table in tables
        ]
        for table, part in zip(tables, parts):
            self.link(table, part)
        return parts

    def replace(
        self,
        table: str,
        rows: DataFrame,
        parts: Sequence[Part] | None = None,
        **measures: str,
    ) -> Part:
        """Replace a table's contents, or only the given parts, with `rows`."""
        self.clear(table, parts)
        return self.append(table, rows, **measures)

    def clear(self, table: str, parts: Sequence[Part] | None = None) -> None:
        """Remove the given parts (default: all) from a table's manifest. Their files remain for active readers."""
        if self.has(table):
            remaining_parts = (
                []
                if parts is None
                else [part for part in self.parts(table) if part not in parts]
            )
            self._listing["tables"][table]["parts"] = [
                asdict(part) for part in remaining_parts
            ]

    def fold_small_parts(self, table: str, **measures: str) -> None:
        """Compact a table's small parts once there are `MAX_SMALL_PARTS`, so frequent appends don't slow down reads."""
        small_parts = [
            part for part in self.parts(table) if part.rows < SMALL_PART_ROWS
        ]
        if len(small_parts) >= MAX_SMALL_PARTS:
            self.replace(
                table,
                self.read(table, small_parts).hint("rebalance"),
                small_parts,
                **measures,
            )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        measures: dict[str, str],
        partition_by: list[str] | None = None,
    ) -> tuple[str, dict[str, Any]]:
        path = f"{table}/{self.version:010}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        observed = rows.observe(
            observation,
            *(expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items()),
        )
        observed.write.parquet(f"{self.root}/{path}", partitionBy=partition_by)
        return path, dict(observation.get)


class Store(_Tables):
    """The tables in a folder, as of the latest commit when the store was last opened, refreshed or written to."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)
        super().__init__(spark, self._folder.uri, 0, {"tables": {}, "marks": {}})
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit. Commit versions are consecutive, so an exponential search finds it."""
        offset = 1
        while self._is_committed(self.version + offset):
            offset *= 2
        if offset > 1:
            candidates = range(self.version + 1, self.version + offset)
            self.version += bisect.bisect_left(
                candidates, True, key=lambda version: not self._is_committed(version)
            )
            self._listing = json.loads(
                self._folder.read_text(_commit_file(self.version))
            )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an exception."""
        self.refresh()
        manifest = copy.deepcopy(self._listing)
        txn = Transaction(self.spark, self.root, self.version + 1, manifest)
        yield txn
        if manifest != self._listing:
            try:
                self._folder.create_text(
                    _commit_file(txn.version), json.dumps(manifest)
                )
            except FileExistsError as exc:
                raise ConcurrentWriteError(
                    f"{self.root} was changed by another writer"
                ) from exc
            self.version, self._listing = txn.version, manifest

    def _is_committed(self, version: int) -> bool:
        return self._folder.exists(_commit_file(version))


def _commit_file(version: int) -> str:
    return f"_commits/{version:010}.json"
