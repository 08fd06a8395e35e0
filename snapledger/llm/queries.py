"""Run each operator on its full table with production settings. Each query takes a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.llm.embedding_dedup import cluster_embeddings
from snapledger.llm.jaccard_join import jaccard_join
from snapledger.llm.language_id import identify_languages, train_language_model
from snapledger.llm.licenses import scan_licenses
from snapledger.llm.line_dedup import remove_repeated_chunks
from snapledger.llm.mixing import plan_mix
from snapledger.llm.quality import score_quality
from snapledger.llm.recipe import (
    MIX,
    in_fold,
    load_language_vocabulary,
    build_packing_manifest,
)
from snapledger.llm.substring_dedup import remove_repeated_substrings
from snapledger.llm.tables import read_table
from snapledger.llm.toxicity import score_toxicity, train_toxicity_model


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a training sequence."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document as `taken`, including repeats."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "rate",
        "copies",
    )


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with one third of them `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    model = train_language_model(
        docs.filter("NOT held_out"), load_language_vocabulary()
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def jaccard_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of linked documents."""
    clustered = jaccard_join(read_table(spark, data_dir, "documents"))
    return clustered.selectExpr(
        "doc_id", "class_id", "n_links", "doc_id <=> class_id AS kept"
    )


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_removed_lines"
    )


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, with one fifth of the labels `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model).withColumn("held_out", held_out)
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted", "cues"
    )


def embedding_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component of near duplicates."""
    clustered = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly", "threshold"
    )


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and their match locations."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "matches"
    )


def substring_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a hash of the remaining content."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
