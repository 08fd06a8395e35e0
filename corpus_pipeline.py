"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Its result is materialized as
Parquet in the shared directory, so losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from snapledger.llm.jaccard_join import drop_near_duplicates
from snapledger.llm.language_id import identify_languages, train_language_model
from snapledger.llm.line_dedup import remove_repeated_chunks
from snapledger.llm.mixing import mix_documents
from snapledger.llm.recipe import MIX, load_language_vocabulary, build_packed_pieces
from snapledger.llm.tables import read_table
from snapledger.session import build_session, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_LANGUAGE_SCORE = 0.8


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language, and drop texts that are null, have no letters or score below the threshold.

    The model is trained on the existing `lang` labels. If there are none, only texts without letters are dropped.
    """
    model = train_language_model(docs, load_language_vocabulary())
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    identified_df = identify_languages(docs, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", col("lang_pred")).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, drop documents that become blank as a result, and recompute `n_chars`."""
    cleaned_df = remove_repeated_chunks(docs).filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights and drop texts without words. Upsampled rows keep their doc_id."""
    return mix_documents(docs.select(DOCUMENT_COLUMNS), **MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its token ids, sequence and offset within that sequence."""
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the pieces, their token ids and their places"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
