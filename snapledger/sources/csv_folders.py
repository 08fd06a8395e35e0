"""Read and write snapshots as single-dialect CSV files in year=/month=/day= partitions, using Spark's CSV source.

Each landing writes its date partitions under a new version directory, then makes them current in a single commit. As
in a versioned bucket, each day is replaced atomically and a failed write leaves existing data intact. Partitions
written directly under the root by external writers are also read, until a landing replaces them.
"""

import datetime
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from snapledger.functions.columns import string_schema
from snapledger.functions.folders import (
    DATE_PARTITION_COLUMNS,
    folder_of,
    date_to_partition_values,
)
from snapledger.sources.folder import Folder
from snapledger.sources.store import Store

# RFC 4180 quoting. With default options, the parser would normalize line breaks inside values and treat a NUL next to
# a quote as an escape character.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files aren't splittable on read, so cap the file size on write.
_WRITE_OPTIONS = {**_DIALECT, "emptyValue": "", "maxRecordsPerFile": "1000000"}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_CURRENT_LANDINGS = "current_landings"


def land_snapshots(
    df: DataFrame, root: str, days: Iterable[datetime.date] = (), **options: str
) -> DataFrame:
    """Write `df` partitioned by `snapshot_date` and return the year, month and day of each partition written.

    Only dates present in `df` or listed in `days` are overwritten. A listed date with no rows becomes empty.
    """
    store = Store(df.sparkSession, root)
    landing_id = f"v{uuid.uuid4().hex[:12]}"
    observation = Observation()
    with store.change() as transaction:
        (
            df.observe(observation, expr("collect_set(snapshot_date) AS days"))
            .withColumns(date_to_partition_values("snapshot_date"))
            .drop("snapshot_date")
            .write.partitionBy(*DATE_PARTITION_COLUMNS)
            .options(**_WRITE_OPTIONS | options)
            .csv(f"{store.root}/landing={landing_id}")
        )
        current_landings = transaction.marks.setdefault(_CURRENT_LANDINGS, {})
        current_landings.update({_day_partition_path(day): None for day in days})
        current_landings.update(
            {_day_partition_path(day): landing_id for day in observation.get["days"]}
        )
    schema = pa.schema(dict.fromkeys(DATE_PARTITION_COLUMNS, pa.string()))
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(map(folder_of, observation.get["days"])), schema)
    )


def scan_snapshots(
    spark: SparkSession, root: str, columns: Sequence[str], **options: str
) -> DataFrame:
    """Read the current version of each day, with string partition columns that support partition pruning.

    Every header must list `columns` in order; use `csv_bodies` for files whose headers may differ.
    """
    store = Store(spark, root)
    schema = string_schema([*columns, *DATE_PARTITION_COLUMNS])
    reader = spark.read.schema(schema).options(
        **_READ_OPTIONS | options, basePath=store.root
    )
    current_landings = store.marks.get(_CURRENT_LANDINGS, {})
    versioned_paths = [
        f"{store.root}/landing={landing_id}/{partition}"
        for partition, landing_id in current_landings.items()
        if landing_id
    ]
    external_paths = [
        f"{store.root}/{partition}"
        for partition in _plain_day_folders(Folder(spark, root))
        if partition not in current_landings
    ]
    return (
        reader.csv(versioned_paths)
        .drop("landing")
        .unionByName(reader.csv(external_paths))
    )


def _plain_day_folders(root: Folder) -> list[str]:
    paths = [""]
    for column in DATE_PARTITION_COLUMNS:
        paths = [
            f"{path}{name}/"
            for path in paths
            for name in root.subfolders(path)
            if name.startswith(f"{column}=")
        ]
    return [path.removesuffix("/") for path in paths]


def _day_partition_path(day: datetime.date) -> str:
    return "/".join(f"{name}={value}" for name, value in folder_of(day).items())
