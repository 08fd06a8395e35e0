"""The ledger: an append-only history of every loaded row, and a first-seen table of each record's first occurrence."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.columns import string_schema
from snapledger.operators.first_seen import insert_if_absent
from snapledger.operators.ids import with_ids
from snapledger.operators.joins import MAX_BROADCAST_HASHES, prefilter_by_keys
from snapledger.register import RECORD_COLUMNS, STANDARD, Profile
from snapledger.session import materialize_counted
from snapledger.sources.folder import Folder
from snapledger.sources.store import Transaction, Part, Store
from snapledger.sources.tables import SCHEMAS, STORED_SCHEMA
from snapledger.views import validate_rows

log = logging.getLogger(__name__)

HISTORY = "history"
FIRST_SEEN = "first_seen"
QUARANTINE = "quarantine"
LOADS = "loads"
LOADED_FILES = "loaded_files"

# Metadata key for the latest load's history part. Rewriting that part changes its path, which invalidates the entry.
_LAST_LOAD = "last_load"

_PROVENANCE_SCHEMA = "load_id bigint, object_key string, version_id string"
_SCHEMAS = {
    HISTORY: f"{STORED_SCHEMA}, {_PROVENANCE_SCHEMA}",
    FIRST_SEEN: f"{STORED_SCHEMA}, load_id bigint",
    QUARANTINE: f"timestamp timestamp_ntz, {_PROVENANCE_SCHEMA}, reason string, line string, {string_schema(RECORD_COLUMNS)}",
    LOADS: SCHEMAS["load_requests"],
    LOADED_FILES: "object_key string, version_id string, landed_at timestamp_ntz, timestamp timestamp_ntz",
}

# Per-part statistics that let a load find the next id, and a rollback find a day's parts, without a table scan.
PART_METRICS = {
    "last_id": "max(id)",
    "first_day": "string(date(min(timestamp)))",
    "last_day": "string(date(max(timestamp)))",
}


@dataclass(frozen=True)
class Load:
    """The parts written by a single load."""

    history: Part
    first_seen: Part
    quarantine: Part


class Ledger(Store):
    """A store containing the history, first-seen, quarantine and load-tracking tables."""

    def __init__(self, spark: SparkSession, root: str, profile: Profile = STANDARD):
        super().__init__(spark, root)
        self.profile = profile

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that first creates any missing tables and compacts small parts."""
        with super().change() as change:
            for table, schema in _SCHEMAS.items():
                change.create(table, schema)
                change.fold_small_parts(
                    table, **(PART_METRICS if table in (HISTORY, FIRST_SEEN) else {})
                )
            yield change

    def set_up(self, **seed_data: DataFrame) -> None:
        """Create the tables and seed them with existing `history` and `first_seen` rows, unless the ledger exists."""
        with self.change() as change:
            if not self.has(HISTORY):
                for table, df in seed_data.items():
                    _update_last_id(
                        change, table, change.append(table, df, **PART_METRICS)
                    )

    def attach(self, **paths: str) -> None:
        """Like `set_up`, but reference Parquet tables in place instead of copying them. They must be immutable."""
        with self.change() as change:
            if self.has(HISTORY):
                return
            agg_exprs = [f"{sql} AS {name}" for name, sql in PART_METRICS.items()]
            reader = self.spark.read.schema(STORED_SCHEMA)
            summaries = [
                reader.parquet(path).selectExpr(f"'{table}'", "count(*)", *agg_exprs)
                for table, path in paths.items()
            ]
            for table, row_count, *metric_values in reduce(
                DataFrame.union, summaries
            ).collect():
                part = Part(
                    Folder(self.spark, paths[table]).uri,
                    row_count,
                    dict(zip(PART_METRICS, metric_values)),
                )
                change.link(table, part)
                _update_last_id(change, table, part)

    def create_views(self, prefix: str = "register_") -> None:
        """Create temp views of both tables' current state, by default register_history and register_first_seen."""
        for table in (HISTORY, FIRST_SEEN):
            self.read(table).selectExpr(
                "id", "timestamp", *RECORD_COLUMNS
            ).createOrReplaceTempView(f"{prefix}{table}")

    def load(
        self, change: Transaction, df: DataFrame, load_id: int | None = None
    ) -> Load:
        """Append all valid rows to history and any new records to first-seen.

        `df` must have the stored columns and `timestamp`. It may also have the lineage columns load_id, object_key and
        version_id, and `reason` and `line` for rows rejected upstream. It is evaluated only once. If all rows share a
        load id, pass it as `load_id`: a column would be used as a tiebreaker, which is more expensive.
        """
        history, quarantine = self.append_history(change, _with_load_id(df, load_id))
        accepted = change.read(HISTORY, [history])
        if "load_id" not in df.columns:
            accepted = accepted.drop("load_id")
        first_seen = self.append_first_seen(change, accepted, history.rows, load_id)
        if history.rows:
            change.marks[_LAST_LOAD] = history.path
        log.info(
            "Wrote %d rows, %d new records, %d rejected rows",
            history.rows,
            first_seen.rows,
            quarantine.rows,
        )
        return Load(history, first_seen, quarantine)

    def append_history(self, change: Transaction, df: DataFrame) -> list[Part]:
        """Validate rows, assign ids and write each row to history or quarantine, in one pass without a shuffle."""
        validated = validate_rows(df, self.profile)
        routed = validated.selectExpr(
            "*", f"if(reason IS NULL, '{HISTORY}', '{QUARANTINE}') AS target"
        )
        parts = change.append_split(
            [HISTORY, QUARANTINE],
            with_ids(routed, _get_last_id(change, HISTORY)),
            **PART_METRICS,
        )
        _update_last_id(change, HISTORY, parts[0])
        return parts

    def append_first_seen(
        self,
        change: Transaction,
        df: DataFrame,
        row_count: int,
        load_id: int | None = None,
    ) -> Part:
        """Insert the records in `df` (`row_count` rows) that aren't in first-seen, each with its earliest timestamp.

        A full snapshot mostly repeats the previous one, whose records are already in first-seen, so a large batch is
        first diffed against the last load. If few records remain, first-seen is prefiltered to avoid shuffling it.
        """
        order_by = [name for name in ("timestamp", "load_id") if name in df.columns]
        existing = change.read(FIRST_SEEN)
        existing_count = sum(part.rows for part in change.parts(FIRST_SEEN))
        prefilter_threshold = min(existing_count // 4, MAX_BROADCAST_HASHES)
        last_load = [
            part
            for part in change.parts(HISTORY)
            if part.path == change.marks.get(_LAST_LOAD)
        ]
        if (
            row_count > prefilter_threshold
            and last_load
            and last_load[0].rows < existing_count
        ):
            delta = insert_if_absent(
                change.read(HISTORY, last_load),
                df,
                RECORD_COLUMNS,
                order_by,
                self.profile.nulls,
            )
            df, row_count = materialize_counted(delta)
        if row_count <= prefilter_threshold:
            existing = prefilter_by_keys(existing, df, RECORD_COLUMNS, row_count)
        inserts = _with_load_id(
            insert_if_absent(
                existing, df, RECORD_COLUMNS, order_by, self.profile.nulls
            ),
            load_id,
        )
        part = change.append(
            FIRST_SEEN,
            with_ids(inserts, _get_last_id(change, FIRST_SEEN)),
            **PART_METRICS,
        )
        _update_last_id(change, FIRST_SEEN, part)
        return part


def _with_load_id(df: DataFrame, load_id: int | None) -> DataFrame:
    return df if load_id is None else df.selectExpr("*", f"{load_id:d}L AS load_id")


def _get_last_id(change: Transaction, table: str) -> int:
    return change.marks.get(f"last_id:{table}", 0)


def _update_last_id(change: Transaction, table: str, part: Part) -> None:
    if part.rows:
        change.marks[f"last_id:{table}"] = max(
            _get_last_id(change, table), part.measures["last_id"]
        )
