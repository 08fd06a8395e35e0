"""Test the generic operators against brute-force results, using inputs that force their multi-task code paths."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest.mock import Mock

import pytest

from snapledger.operators import graphs, joins
from snapledger.operators.first_seen import insert_if_absent
from snapledger.operators.graphs import connected_components, find_nearest_origins
from snapledger.operators.ids import with_deterministic_ids
from snapledger.operators.mapping import apply_mapping, enforce_max_length
from snapledger.operators.sequences import POSITIONS_PER_BLOCK, find_consecutive_runs
from snapledger.operators.similarity import find_similar_pairs, build_spelling_blocks
from snapledger.sources.tables import read_table
from snapledger.views import select_records
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    make_df,
    read_table_rows,
)

EDGE_SCHEMA = "source string, target string"


def generate_random_words(seed, count, alphabet, max_length):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def test_mapping_is_case_insensitive_and_fills_missing_columns_with_null(spark):
    df = make_df(
        spark,
        "A string, b string, dropped string",
        [("7", "x", "y"), ("A-12", None, "y")],
    )
    mapped_df = apply_mapping(
        df, {"a": "number", "B": "text", "c": "absent"}, {"number": "int"}
    )
    assert mapped_df.dtypes == [
        ("number", "int"),
        ("text", "string"),
        ("absent", "string"),
    ]
    assert_same_rows(mapped_df, [(7, "x", None), (None, None, None)])


def test_enforce_max_length_truncates_only_trailing_spaces(spark):
    df = make_df(
        spark,
        "v string",
        [("abc",), ("ab   ",), ("\U0001f6e9" * 3,), (None,), ("abcd",), ("abc\t",)],
    )
    reason = "longer than 3 characters: v"
    assert_same_rows(
        enforce_max_length(df, ["v"], 3),
        [
            ("abc", None),
            ("ab ", None),
            ("\U0001f6e9" * 3, None),
            (None, None),
            ("abcd", reason),
            ("abc\t", reason),
        ],
    )


@pytest.mark.parametrize(
    "nulls, inserted",
    [
        ("equal", [(None, "a", 1), ("A", "b", 2)]),
        ("distinct", [("a", None, 1), ("a", None, 2), (None, "a", 1), ("A", "b", 2)]),
    ],
)
def test_insert_if_absent_null_semantics(spark, nulls, inserted):
    stored_df = make_df(
        spark, "x string, y string", [("a", None), ("a", "b"), ("a", "b")]
    )
    rows = [
        ("a", None, 1),
        ("a", None, 2),
        (None, "a", 1),
        ("a", "b", 1),
        ("A", "b", 3),
        ("A", "b", 2),
    ]
    batch_df = make_df(spark, "x string, y string, at int", rows)
    assert_same_rows(
        insert_if_absent(stored_df, batch_df, ["x", "y"], ["at"], nulls), inserted
    )


def test_prefilter_applies_only_within_broadcast_limit(spark):
    large_df = spark.range(100)
    small_df = spark.range(3)
    assert joins.prefilter_by_keys(large_df, small_df, ["id"], 3).count() == 3
    assert (
        joins.prefilter_by_keys(
            large_df, small_df, ["id"], joins.MAX_BROADCAST_HASHES + 1
        )
        is large_df
    )


@pytest.mark.query("assign_ids")
def test_ids_start_above_stored_max_and_increase_with_date(spark, result, data_dir):
    rows = sorted(result, key=lambda row: row["id"])
    ids = [row.pop("id") for row in rows]
    dates = [row["snapshot_date"] for row in rows]
    assert len(set(ids)) == len(ids)
    assert ids[0] > max(
        0, *(row["id"] for row in read_table_rows(data_dir, "stored_history"))
    )
    assert dates == sorted(dates)
    assert_same_rows(rows, select_records(read_table(spark, data_dir, "registry_raw")))


def test_ids_are_independent_of_partitioning_with_many_duplicates(spark):
    df = spark.range(50_000).selectExpr(
        "DATE '2024-01-01' + int(id % 2) AS day", "if(id < 3000, string(id), NULL) v"
    )
    rows_with_ids = collect_dicts(with_deterministic_ids(df, "day", ["v"], 10))
    assert len({row["id"] for row in rows_with_ids}) == 50_000
    assert_same_rows(
        with_deterministic_ids(df.repartition(5), "day", ["v"], 10), rows_with_ids
    )


def test_ids_match_hash_bucket_offsets_with_nulls_and_duplicates(spark):
    day1 = dt.date(2024, 1, 1)
    day2 = dt.date(2024, 1, 2)
    row_counts = {
        (day1, "full", "x"): 10_000,
        (day1, "over", "x"): 10_001,
        (day1, None, None): 20_001,
    }
    row_counts |= {
        (day, a, b): 2 for day in (day1, day2) for a in (None, "") for b in ("", "x")
    }
    row_counts |= {(day2, "over", "x"): 3} | {
        (day2, str(i), None): 1 + i % 2 for i in range(2000)
    }
    rows = list(Counter(row_counts).elements())

    chunks = [
        (*row, offset, min(count - offset, 10_000))
        for row, count in row_counts.items()
        for offset in range(0, count, 10_000)
    ]
    bucketed_df = make_df(
        spark, "day date, a string, b string, at bigint, size int", chunks
    ).selectExpr("day", "pmod(xxhash64(a, b, at), 65536) AS bucket", "a", "b", "size")
    bucket_capacity = Counter(day for day, _, _ in rows)
    assigned_counts = Counter()
    expected = []
    for day, bucket, a, b, size in bucketed_df.orderBy("a", "b").collect():
        id_offset = (
            10
            + 65_536 * bucket_capacity[day1] * (day == day2)
            + bucket * bucket_capacity[day]
            + assigned_counts[day, bucket]
        )
        expected += [
            (id_offset + row_number, day, a, b) for row_number in range(1, size + 1)
        ]
        assigned_counts[day, bucket] += size
    result_df = with_deterministic_ids(
        make_df(spark, "day date, a string, b string", rows), "day", ["a", "b"], 10
    )
    assert_same_rows(result_df, expected)


def test_consecutive_runs_span_block_boundaries(spark):
    block_size = POSITIONS_PER_BLOCK
    runs = [
        (0, 0),
        (2, 5),
        (block_size - 2, 3 * block_size + 1),
        (3 * block_size + 3, 4 * block_size - 1),
        (5 * block_size, 5 * block_size),
    ]
    rows = [
        (key, position)
        for key in ("a", None)
        for first, last in runs
        for position in range(first, last + 1)
    ]
    assert_same_rows(
        find_consecutive_runs(
            make_df(spark, "key string, at bigint", rows), ["key"], "at"
        ),
        [
            (key, first, last, last - first + 1)
            for key in ("a", None)
            for first, last in runs
        ],
    )


def test_forward_asof_join(spark):
    rng = random.Random(1)

    def generate_rows(count):
        timestamps = (
            dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(-200, 200) / 4)
            for _ in range(count)
        )
        return [
            (rng.choice(["a", "b", None]), ts, row_id)
            for row_id, ts in enumerate(timestamps)
        ]

    left = generate_rows(600)
    right = generate_rows(60)
    expected = []
    for key, left_ts, left_id in left:
        candidates = [
            (right_ts, right_id)
            for right_key, right_ts, right_id in right
            if key
            and right_key == key
            and 0 <= (right_ts - left_ts).total_seconds() <= 5
        ]
        expected.append((left_id, min(candidates)[1] if candidates else None))
    input_dfs = (
        make_df(spark, f"k string, t timestamp_ntz, {name} int", rows)
        for name, rows in zip("nm", (left, right))
    )
    assert_same_rows(
        joins.forward_asof_join(*input_dfs, ["k"], "t", 5, ["m"]).select(
            "n", "following.m"
        ),
        expected,
    )


def test_connected_components_with_long_chains_and_hubs_split_across_tasks(spark):
    components = [
        [f"chain{n:03}" for n in range(300)],
        [f"star{n}" for n in range(200)],
        ["x", "y"],
    ]
    edges = [
        *itertools.pairwise(components[0]),
        *((node, "star7") for node in components[1]),
    ]
    edges += [("x", "y"), ("y", "x"), ("z", "z")]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    nodes_by_label = defaultdict(list)
    for row in collect_dicts(
        connected_components(make_df(session, EDGE_SCHEMA, edges), edges_per_chunk=40)
    ):
        nodes_by_label[row["label"]].append(row["node"])
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, components)
    )


def test_nearest_origins_with_cycles_and_long_chain(spark):
    rng = random.Random(2)
    nodes = [f"n{i:03}" for i in range(250)]
    edges = [(rng.choice(nodes[:100]), rng.choice(nodes[:100])) for _ in range(150)]
    edges += [
        *itertools.pairwise(nodes[100:]),
        (nodes[-1], nodes[105]),
        ("ring1", "ring2"),
        ("ring2", "ring1"),
    ]
    origins = [*nodes[:5], nodes[100], "alone"]
    nearest_by_node = {origin: (0, origin) for origin in origins}
    for _, (source, target) in itertools.product(nodes, edges):
        if source in nearest_by_node:
            candidate = (nearest_by_node[source][0] + 1, nearest_by_node[source][1])
            nearest_by_node[target] = min(
                nearest_by_node.get(target, candidate), candidate
            )
    result_df = find_nearest_origins(
        make_df(spark, "node string", zip(origins)), make_df(spark, EDGE_SCHEMA, edges)
    )
    assert_same_rows(
        result_df, [(node, *nearest) for node, nearest in nearest_by_node.items()]
    )


def test_nearest_origins_avoids_one_iteration_per_hop_when_hubs_link_into_chain(
    spark, monkeypatch
):
    chain = [f"n{i:02}" for i in range(49)]
    edges = [
        *itertools.pairwise(chain),
        ("B", "C"),
        ("C", "B"),
        *itertools.product("AB", chain[1:]),
    ]
    materialize_spy = Mock(wraps=graphs.materialize_counted)
    monkeypatch.setattr(graphs, "materialize_counted", materialize_spy)
    result_df = find_nearest_origins(
        make_df(spark, "node string", [(chain[0],)]), make_df(spark, EDGE_SCHEMA, edges)
    )
    assert_same_rows(
        result_df, [(node, hops, chain[0]) for hops, node in enumerate(chain)]
    )
    # Count only this session's calls: background queries call the same function from their own sessions.
    assert (
        0
        < sum(
            call.args[0].sparkSession is spark
            for call in materialize_spy.call_args_list
        )
        <= 14
    )


@pytest.mark.parametrize("piece_length", [2, 3, 256])
def test_names_share_block_if_and_only_if_they_are_spelling_variants(
    spark, piece_length
):
    def is_spelling_variant(a, b):
        deletions = [
            {word[:i] + word[i + 1 :] for i in range(len(word))} for word in (a, b)
        ]
        is_substitution = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return (
            is_substitution
            or b in deletions[0]
            or a in deletions[1]
            or sorted(a.split()) == sorted(b.split())
        )

    normalized_names = sorted(
        {
            " ".join(word.split())
            for word in generate_random_words(3, 400, "ab\U0001d400 ", 7)
        }
        - {""}
    )
    blocks = defaultdict(set)
    for row in collect_dicts(
        build_spelling_blocks(
            make_df(spark, "form string", zip(normalized_names)), piece_length
        )
    ):
        blocks[row["block"]].add(row["form"])
    candidate_pairs = {
        pair
        for block in blocks.values()
        for pair in itertools.combinations(sorted(block), 2)
    }
    assert candidate_pairs == {
        pair
        for pair in itertools.combinations(normalized_names, 2)
        if is_spelling_variant(*pair)
    }


@pytest.mark.parametrize(
    "threshold, bucket_size", [(Fraction(7, 10), 3), (Fraction(1, 2), 12)]
)
def test_splitting_large_buckets_preserves_all_similar_pairs(
    spark, threshold, bucket_size
):
    texts = sorted(
        {
            *generate_random_words(4, 300, "ab", 9),
            *generate_random_words(5, 300, "abc", 30),
            *("c" * n for n in range(3, 20)),
        }
    )
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) > 2
    }
    jaccard_by_pair = {
        (a, b): Fraction(len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))
        for a, b in itertools.combinations(trigrams, 2)
    }
    assert_same_rows(
        find_similar_pairs(
            make_df(spark, "text string", zip(texts)), threshold, bucket_size
        ),
        [
            (*pair, float(similarity))
            for pair, similarity in jaccard_by_pair.items()
            if similarity >= threshold
        ],
    )
