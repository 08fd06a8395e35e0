"""Helpers for reading corpus tables, locating tokenizer files and selecting training data."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from snapledger.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the Parquet file or directory named after it."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one (doc_id, `label`) row for each doc_id whose non-null values of `column` are all 0 or all 1."""
    return (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.min(column).cast("int").alias("label"),
            F.max(column).cast("int").alias("highest"),
        )
        .filter("label = highest AND label IN (0, 1)")
        .drop("highest")
    )


def bounded_sample(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` of the `row_count` rows in `df`, deterministically by row hash.

    Pre-filters to about twice the sample size, since a top-k alone would send `max_rows` rows from every task to one.
    """
    sample_key = pmod(xxhash64(*df.columns), lit(max(row_count, 1)))
    return (
        df.filter(sample_key < 2 * max_rows)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
