"""Tests for the named queries and the pipeline on edge-case rows and empty tables."""

import random
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from snapledger.llm import queries
from snapledger.llm.packing import assemble_sequences
from snapledger.llm.recipe import SEQUENCE_TOKENS, TOKENIZER
from snapledger.llm.tables import SCHEMAS, read_table, tokenizer_file
from snapledger.session import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

LEADING_COLUMNS = {
    queries.toxicity_query: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.embedding_dedup_query: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.source_mix_query: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.language_id_query: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.jaccard_join_query: "doc_id bigint, class_id bigint, n_links bigint, kept boolean",
    queries.quality_query: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.line_dedup_query: "doc_id bigint, text string, n_removed_lines bigint",
    queries.license_scan_query: "doc_id bigint, licenses array<string>",
    queries.substring_dedup_query: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
}

CLEAN_DOC_IDS = range(60)
EXACT_COPY = 100
NEAR_COPY = 101
WITH_BORROWED_LINES = 102


def corpus():
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "\n".join(random_text(rng, 15, lang) for _ in range(12)),
            lang,
            f"site{doc_id % 4}",
        )
        for doc_id, lang in zip(CLEAN_DOC_IDS, list(SYLLABLES) * 20)
    ]
    return [
        *rows,
        (EXACT_COPY, *rows[0][1:]),
        (NEAR_COPY, rows[1][1].replace("\n", " ") + " ende", *rows[1][2:]),
        (WITH_BORROWED_LINES, f"{random_text(rng, 400)}\n{rows[3][1]}", *rows[3][2:]),
        *edge_case_rows(),
    ]


def written(spark, data_dir, rows):
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(
            [(row[0], 1, 0) for row in rows[::2]], SCHEMAS["labels"]
        ),
        "embeddings": spark.createDataFrame(
            [(row[0], [1.0, 0.5], 0) for row in rows], SCHEMAS["embeddings"]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("corpus"), corpus())


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_one_row_per_input_row(
    spark, corpus_dir, query
):
    result = query(spark, corpus_dir)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[query])
    assert sort_rows(row[0] for row in collect_sorted(result, "*")) == sort_rows(
        row[0] for row in corpus()
    )


def test_queries_handle_table_of_null_and_blank_texts(spark, tmp_path):
    data_dir = written(
        spark, tmp_path, [(1, None, "en"), (2, "", "en"), (3, " \n", "de")]
    )
    for query in [*LEADING_COLUMNS, queries.packing_query]:
        assert [row[0] for row in collect_sorted(query(spark, data_dir), "*")] == [
            1,
            2,
            3,
        ], query.__name__


def test_packing_checksum_is_crc32_of_four_byte_token_ids(spark, corpus_dir):
    text = corpus()[0][1]
    ids = Tokenizer.from_file(tokenizer_file(TOKENIZER)).encode(
        text, add_special_tokens=False
    ).ids + [1]
    checksum = zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
    pieces = queries.packing_query(spark, corpus_dir)
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert pieces.dtypes == [(name, "bigint") for name in columns]
    assert collect_sorted(pieces.filter("doc_id = 0"), *columns[1:5]) == [
        (0, len(ids), checksum, len(ids))
    ]


def test_packing_stage_token_ids_round_trip_through_assembled_sequences(spark):
    texts = [random_text(random.Random(count), count) for count in (5, 300, 2000)]
    pieces = materialize(
        corpus_pipeline.pack_sequences(
            spark, documents(spark, enumerate(texts)), "unused"
        )
    )
    sequences = dict(
        collect_sorted(
            assemble_sequences(pieces, SEQUENCE_TOKENS, pad_id=0), "sequence_id", "ids"
        )
    )
    restored = [b""] * len(texts)
    for piece in pieces.orderBy("start").collect():
        ids = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert zlib.crc32(ids) == piece.ids_crc32
        restored[piece.doc_id] += ids
    encodings = Tokenizer.from_file(tokenizer_file(TOKENIZER)).encode_batch(
        texts, add_special_tokens=False
    )
    assert restored == [
        b"".join(token.to_bytes(4, "little") for token in [*encoding.ids, 1])
        for encoding in encodings
    ]


def test_packing_stage_returns_token_ids_for_duplicate_and_null_doc_ids(
    spark, corpus_dir
):
    pieces = corpus_pipeline.pack_sequences(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    expected = collect_sorted(
        queries.packing_query(spark, corpus_dir),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert (
        collect_sorted(
            pieces.selectExpr("doc_id", "start", "length", "crc32(ids)"), "*"
        )
        == expected
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize(
            stage(spark, with_clashing_columns(docs), corpus_dir)
        )
    id_counts = {
        name: Counter(doc_id for (doc_id,) in collect_sorted(df, "doc_id"))
        for name, df in outputs.items()
    }
    pieces = outputs.pop("packing")

    assert all(
        df.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        for df in outputs.values()
    )
    assert (
        id_counts["language_id"].keys().isdisjoint(range(9000, 9004))
        and EXACT_COPY in id_counts["language_id"]
    )
    assert (
        EXACT_COPY not in id_counts["line_dedup"]
        and NEAR_COPY in id_counts["line_dedup"]
    )
    (deduped_doc,) = (
        outputs["line_dedup"].filter(f"doc_id = {WITH_BORROWED_LINES}").collect()
    )
    assert deduped_doc.text.count("\n") < 8 and deduped_doc.n_chars == len(
        deduped_doc.text
    )
    assert NEAR_COPY not in id_counts["jaccard_join"] and id_counts[
        "jaccard_join"
    ].keys() >= {*CLEAN_DOC_IDS, WITH_BORROWED_LINES}
    assert {id_counts["source_mix"][doc_id] for doc_id in CLEAN_DOC_IDS} <= {0, 1, 2}
    assert id_counts["source_mix"].total() > id_counts["jaccard_join"].total()
    assert collect_sorted(pieces.filter("start = 0"), "doc_id") == collect_sorted(
        outputs["source_mix"], "doc_id"
    )


def test_pipeline_drops_exact_duplicates_with_blank_lines_between_paragraphs(
    spark, tmp_path
):
    originals = [
        (doc_id, text.replace("\n", "\n\n"), lang, "web")
        for doc_id, text, lang, _ in corpus()[: len(CLEAN_DOC_IDS)]
    ]
    duplicates = [(EXACT_COPY + doc_id, *rest) for doc_id, *rest in originals[:10]]
    pieces = corpus_pipeline.run(
        spark, written(spark, tmp_path, originals + duplicates)
    )
    assert {doc_id for (doc_id,) in collect_sorted(pieces, "doc_id")} == set(
        CLEAN_DOC_IDS
    )


def test_language_filter_drops_only_texts_without_letters_when_unlabeled(spark):
    docs = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    assert collect_sorted(
        corpus_pipeline.keep_identified_languages(spark, docs, "unused"), "doc_id"
    ) == [(1,)]


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).isEmpty()
