"""Command-line interface with one subcommand per job."""

import argparse
import dataclasses
import datetime
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from snapledger.models.party_master import merge_snapshots
from snapledger.models.party_match import train_matcher, with_features
from snapledger.operators.snapshots import Calendar, with_snapshot_date
from snapledger.plans import (
    acquisition,
    crawl,
    daily_load,
    export,
    file_load,
    maintenance,
    ordered_loads,
    validity,
)
from snapledger.plans.history_restore import restore_history, uncovered_loads
from snapledger.plans.ledger import Ledger
from snapledger.plans.serial_recovery import recover_serials
from snapledger.plans.store_setup import set_up_ledger
from snapledger.queries import get_named_queries
from snapledger.register import KEY_PREFIX, PROFILES, SOURCE_COLUMNS, Profile
from snapledger.session import build_session
from snapledger.sources.csv_folders import land_snapshots, scan_snapshots
from snapledger.sources.jdbc import Database
from snapledger.sources.store import Store
from snapledger.sources.tables import SCHEMAS, read_table, stream_table
from snapledger.streaming import (
    download_monitor,
    ingest,
    job_monitor,
    landing_watch,
    register_state,
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("snapledger").setLevel(logging.INFO)
    args.run(build_session(f"snapledger {args.command}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Call `args.run(spark, args)` on the parsed arguments to execute the subcommand."""
    option_specs = {
        "--data": dict(required=True, help="folder of the input tables"),
        "--from-data": dict(
            help="folder with stored_history and stored_first_seen to take over"
        ),
        "--source": dict(required=True, help="the raw register table"),
        "--format": dict(
            choices=["parquet", "csv"], default="parquet", help="format of --source"
        ),
        "--store": dict(required=True, help="folder of the tables that the job keeps"),
        "--landing": dict(required=True, help="landing folder"),
        "--prefix": dict(
            default=KEY_PREFIX, help="first part of the keys in the landing folder"
        ),
        "--load-id": dict(
            required=True,
            type=int,
            help="a load with an id that was used before does nothing",
        ),
        "--load-time": dict(
            type=datetime.datetime.fromisoformat,
            default=datetime.datetime.now(datetime.UTC),
            help="default: now",
        ),
        "--profile": dict(
            choices=PROFILES, default="standard", help="rules of the load"
        ),
        "--overlong": dict(
            choices=["quarantine", "fail"],
            default="quarantine",
            help="what a too long value does",
        ),
        "--day": dict(required=True, type=datetime.date.fromisoformat),
        "--url": dict(required=True, help="JDBC URL"),
        "--table": dict(required=True, help="database table"),
        "--properties": dict(
            type=Path,
            help="JSON file with connection properties, such as user and password",
        ),
        "--every": dict(
            help="keep running and look for data this often, like '1 minute'; default: catch up and stop"
        ),
        "--output": dict(
            help="new folder for the result as Parquet; default: show the first rows"
        ),
        "stream": dict(choices=STREAMS),
        "query": dict(
            choices=get_named_queries(), metavar="NAME", help="one of: %(choices)s"
        ),
        "name": dict(help="name of the table"),
        "statement": dict(help="SQL over register_history and register_first_seen"),
    }
    parser = argparse.ArgumentParser(
        prog="snapledger", description="Turn full dumps of a register into history."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **option_specs[option])
    return parser


def _set_up(spark: SparkSession, given: Arguments) -> None:
    """Create the ledger if it does not exist."""
    if given.from_data:
        set_up_ledger(spark, given.from_data, given.store)
    else:
        Ledger(spark, given.store).set_up()


def _acquire(spark: SparkSession, given: Arguments) -> None:
    """Write each register's download to the landing folder under a date-partitioned key."""
    acquisition.acquire(
        Store(spark, given.store),
        *_read_downloads(spark, given),
        given.landing,
        given.prefix,
    )


def _land(spark: SparkSession, given: Arguments) -> None:
    """Write snapshots as date-partitioned CSV, overwriting the matching partitions."""
    land_snapshots(with_snapshot_date(_read_source(spark, given)), given.landing)


def _crawl(spark: SparkSession, given: Arguments) -> None:
    """Catalog new and replaced files from a bucket inventory and log their schema drift."""
    crawl.crawl(
        Store(spark, given.store), read_table(spark, given.data, "landed_files")
    )


def _crawl_folder(spark: SparkSession, given: Arguments) -> None:
    """Catalog new and replaced files in the landing folder and log deleted files."""
    with Store(spark, given.store).change() as transaction:
        crawl.crawl_folder(
            transaction,
            given.landing,
            datetime.datetime.now(datetime.UTC),
            given.prefix,
        )


def _watch(spark: SparkSession, given: Arguments) -> None:
    """Watch the landing folder, cataloging and loading each new or replaced file."""
    ledger = _open_ledger(spark, given)
    landing_watch.start_folder_ingest(
        ledger, given.landing, given.prefix, given.every
    ).awaitTermination()


def _load(spark: SparkSession, given: Arguments) -> None:
    """Load the latest snapshot into the ledger."""
    daily_load.load_latest_snapshot(
        _open_ledger(spark, given),
        _read_source(spark, given),
        given.load_id,
        given.load_time,
    )


def _load_orders(spark: SparkSession, given: Arguments) -> None:
    """Process all new load requests."""
    raw_df = read_table(spark, given.data, "registry_raw")
    requests_df = read_table(spark, given.data, "load_requests")
    ordered_loads.load_orders(_open_ledger(spark, given), raw_df, requests_df)


def _load_files(spark: SparkSession, given: Arguments) -> None:
    """Load each register's latest file from the landing folder."""
    file_load.load_latest_files(
        _open_ledger(spark, given), given.landing, given.load_time, given.prefix
    )


def _download_and_load(spark: SparkSession, given: Arguments) -> None:
    """Write the downloads to the landing folder and load all new files."""
    file_load.download_and_load(
        _open_ledger(spark, given),
        *_read_downloads(spark, given),
        given.landing,
        given.prefix,
    )


def _export(spark: SparkSession, given: Arguments) -> None:
    """Append the latest snapshot to a database table."""
    database = Database(
        given.url, json.loads(given.properties.read_text()) if given.properties else {}
    )
    store = Store(spark, given.store)
    export.export_latest_snapshot(
        store,
        _read_source(spark, given),
        database,
        given.table,
        given.load_id,
        _build_profile(given),
    )


def _repair(spark: SparkSession, given: Arguments) -> None:
    """Deduplicate the first-seen table."""
    maintenance.repair_first_seen(Ledger(spark, given.store))


def _roll_back(spark: SparkSession, given: Arguments) -> None:
    """Roll back one day's loads from the ledger."""
    maintenance.roll_back_day(Ledger(spark, given.store), given.day)


def _compact(spark: SparkSession, given: Arguments) -> None:
    """Write the history compacted into runs of consecutive loads."""
    maintenance.write_compacted_history(Ledger(spark, given.store))


def _restore(spark: SparkSession, given: Arguments) -> None:
    """Restore the listed loads from a compacted history."""
    runs_df = read_table(spark, given.data, "archived_runs")
    loads_df = read_table(spark, given.data, "archived_loads")
    restore_history(Store(spark, given.store), runs_df, loads_df)


def _recover_serials(spark: SparkSession, given: Arguments) -> None:
    """Recover serial numbers that legacy loads changed or lost."""
    recover_serials(Ledger(spark, given.store), _read_source(spark, given))


def _update_periods(spark: SparkSession, given: Arguments) -> None:
    """Update the records' validity periods."""
    raw_df = _read_source(spark, given)
    validity.update_periods(Store(spark, given.store), raw_df, Calendar.of(raw_df))


def _update_parties(spark: SparkSession, given: Arguments) -> None:
    """Merge new snapshots into the party master table."""
    raw_df = read_table(spark, given.data, "registry_raw")
    pairs_df = read_table(spark, given.data, "party_pairs")
    merge_snapshots(
        Store(spark, given.store),
        raw_df,
        Calendar.of(raw_df).dates,
        train_matcher(with_features(pairs_df)),
    )


def _stream(spark: SparkSession, given: Arguments) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    store = Store(spark, given.store)

    def read_stream(table_name: str) -> DataFrame:
        return stream_table(spark, given.data, table_name)

    def read_batch(table_name: str) -> DataFrame:
        return read_table(spark, given.data, table_name)

    match given.stream:
        case "ingest":
            query = ingest.start_ingest(
                _open_ledger(spark, given), read_stream("registry_raw"), given.every
            )
        case "arrivals":
            ledger = _open_ledger(spark, given)
            events_df = read_stream("arrival_events")
            query = ingest.start_arrival_load(
                ledger, events_df, lambda: read_batch("landed_files"), every=given.every
            )
        case "deletions":
            query = landing_watch.start_deletion_log(
                store, read_stream("arrival_events"), every=given.every
            )
        case "current-register":
            query = register_state.start_current_register(
                store, read_stream("registry_raw"), given.every
            )
        case "claim-alerts":
            first_seen_df = read_batch("stored_first_seen")
            query = register_state.start_claim_alerts(
                store, read_stream("registry_raw"), first_seen_df, given.every
            )
        case "failure-alerts":
            query = job_monitor.start_failure_alerts(
                store, read_stream("job_events"), given.every
            )
        case "job-runs":
            query = job_monitor.start_job_runs(
                store, read_stream("job_events"), given.every
            )
        case "crawl-watch":
            query = job_monitor.start_crawl_watch(
                store, read_stream("job_events"), given.every
            )
        case "error-alarm":
            query = download_monitor.start_error_alarm(
                store, read_stream("run_metrics"), every=given.every
            )
        case "fetch-alarm":
            pages_df = read_stream("listing_pages")
            responses_df = read_stream("file_responses")
            query = download_monitor.start_fetch_alarm(
                store, pages_df, responses_df, given.every
            )
    query.awaitTermination()


def _run_query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query."""
    _write_or_show(get_named_queries()[given.query](spark, given.data), given)


def _read_table(spark: SparkSession, given: Arguments) -> None:
    """Read a table from a store, such as quarantine, catalog, job_runs or parties."""
    store = Store(spark, given.store)
    _write_or_show(
        READERS[given.name](store) if given.name in READERS else store.read(given.name),
        given,
    )


def _run_sql(spark: SparkSession, given: Arguments) -> None:
    """Run a SQL statement against the ledger."""
    Ledger(spark, given.store).create_views()
    _write_or_show(spark.sql(given.statement), given)


def _read_source(spark: SparkSession, given: Arguments) -> DataFrame:
    if given.format == "csv":
        return scan_snapshots(spark, given.source, SOURCE_COLUMNS)
    return spark.read.schema(SCHEMAS["registry_raw"]).parquet(given.source)


def _read_downloads(
    spark: SparkSession, given: Arguments
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, given.data, "listing_pages"), read_table(
        spark, given.data, "file_responses"
    )


def _build_profile(given: Arguments) -> Profile:
    return dataclasses.replace(PROFILES[given.profile], overlong=given.overlong)


def _open_ledger(spark: SparkSession, given: Arguments) -> Ledger:
    return Ledger(spark, given.store, _build_profile(given))


def _write_or_show(df: DataFrame, given: Arguments) -> None:
    if given.output:
        df.write.parquet(given.output)
    else:
        df.show()


STREAMS = (
    "ingest",
    "arrivals",
    "deletions",
    "current-register",
    "claim-alerts",
    "failure-alerts",
    "job-runs",
    "crawl-watch",
    "error-alarm",
    "fetch-alarm",
)

# Custom readers for tables that need more processing than a plain union of their stored parts.
READERS = {
    "outcomes": acquisition.OUTCOMES.read,
    "downloads": acquisition.DOWNLOADS.read,
    "download_failures": acquisition.download_failures,
    "catalog": crawl.CATALOG.read,
    "file_presence": crawl.file_presence,
    "uncovered_loads": uncovered_loads,
    "periods": validity.stored_periods,
    "current_register": register_state.current_register,
    "failure_alerts": job_monitor.stored_alerts,
    "job_runs": job_monitor.JOB_RUNS.read,
    "crawls_without_load": job_monitor.OPEN_CRAWLS.read,
    "error_alarms": download_monitor.ERROR_ALARMS.read,
    "fetch_alarms": download_monitor.FETCH_ALARMS.read,
}

COMMANDS = {
    "setup": (_set_up, "--store --from-data"),
    "acquire": (_acquire, "--data --store --landing --prefix"),
    "land": (_land, "--source --format --landing"),
    "crawl": (_crawl, "--data --store"),
    "crawl-folder": (_crawl_folder, "--landing --prefix --store"),
    "watch": (_watch, "--landing --prefix --store --every --profile --overlong"),
    "load": (
        _load,
        "--source --format --store --load-id --load-time --profile --overlong",
    ),
    "load-orders": (_load_orders, "--data --store --profile --overlong"),
    "load-files": (
        _load_files,
        "--landing --prefix --store --load-time --profile --overlong",
    ),
    "download-and-load": (
        _download_and_load,
        "--data --landing --prefix --store --profile --overlong",
    ),
    "export": (
        _export,
        "--source --format --store --url --table --load-id --properties --profile --overlong",
    ),
    "repair": (_repair, "--store"),
    "rollback": (_roll_back, "--store --day"),
    "compact": (_compact, "--store"),
    "restore": (_restore, "--data --store"),
    "recover-serials": (_recover_serials, "--source --format --store"),
    "periods": (_update_periods, "--source --format --store"),
    "parties": (_update_parties, "--data --store"),
    "stream": (_stream, "stream --data --store --every --profile --overlong"),
    "query": (_run_query, "query --data --output"),
    "table": (_read_table, "name --store --output"),
    "sql": (_run_sql, "statement --store --output"),
}
