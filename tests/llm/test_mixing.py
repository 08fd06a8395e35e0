import math
import random
from collections import Counter, defaultdict

import pytest

from snapledger.llm.mixing import mix_documents, plan_mix
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    with_clashing_columns,
    collect_sorted,
)

SETTINGS = {"weights": (3, 1, 2), "total_share": 1.5, "max_repeats": 2}


def corpus():
    """Generate a skewed corpus: one source has over a third of the rows, and another has only a blank document."""
    rng = random.Random(1)
    sources = rng.choices(
        ["Z", "a", "b", "c", "web", "é", "", None], [8, 8, 14, 40, 9, 8, 8, 5], k=900
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(5, 1)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, *edge_case_rows(), (9500, " ", "en", "ü")]


def reference_targets(sizes, weights, total, max_repeats):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = total - sum(capped.values())
        allocations = {
            source: weight and remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: cap
            for source in allocations
            if allocations[source] > (cap := max_repeats * sizes[source])
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(with_clashing_columns(documents(spark, corpus())), **SETTINGS)


def test_sources_reach_their_capped_targets(plan):
    groups = group_by_source(plan)
    sizes = Counter()
    for _, text, _, source in corpus():
        sizes[source] += len((text or "").encode().split())
    weights = dict(
        zip(sorted(groups, key=lambda source: (source is None, source)), [3, 1, 2] * 3)
    )
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert sum(map(len, groups.values())) == len(corpus())
    for source, rows in groups.items():
        assert {(row.source_size, round(row.target, 4)) for row in rows} == {
            (sizes[source], round(targets[source], 4))
        }
        abs_error = abs(sum(row.copies * row.size for row in rows) - targets[source])
        assert abs_error <= (
            0.01 * targets[source] if source else max(row.size for row in rows) / 2
        )


def test_rates_are_exponentially_tilted_meet_targets_and_round_to_adjacent_integers(
    plan,
):
    tilt_signs = set()
    for rows in group_by_source(plan).values():
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-9 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-4
        )
        assert all(
            math.floor(row.rate)
            <= row.copies
            <= math.ceil(row.rate)
            <= 2 * bool(row.size)
            for row in rows
        )
        tilt_signs.update(tilt > 0 for tilt in tilts)
    assert tilt_signs == {False, True}


def test_mix_matches_plan_regardless_of_partitioning_and_uses_no_python_udfs(
    spark, plan
):
    docs_df = with_clashing_columns(documents(spark, corpus()[::-1], partitions=7))
    mixed_df = mix_documents(docs_df, **SETTINGS)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        (row.doc_id,) for row in plan.collect() for _ in range(row.copies)
    )
    assert Counter(collect_sorted(mixed_df, "doc_id")) == expected_counts
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "InArrow" not in physical_plan


def test_named_weights_exclude_unlisted_sources(spark):
    groups = group_by_source(
        plan_mix(
            documents(spark, corpus()),
            {"a": 4, "c": 1, "absent": 9},
            0.3,
            max_repeats=5,
        )
    )
    total = 0.3 * sum(rows[0].source_size for rows in groups.values())
    sampled_words = {
        source: num_words
        for source, rows in groups.items()
        if (num_words := sum(row.copies * row.size for row in rows))
    }
    assert sampled_words == pytest.approx(
        {"a": 0.8 * total, "c": 0.2 * total}, rel=0.01
    )


def test_empty_input(spark):
    assert mix_documents(documents(spark, []), **SETTINGS).isEmpty()
