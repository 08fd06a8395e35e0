"""Tests for the ML jobs: held-out metrics, data leakage and ID stability."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from snapledger.models import party_master
from snapledger.models.aircraft_types import build_type_aliases, build_type_catalog
from snapledger.models.logistic import LogisticModel
from snapledger.models.manufacturers import (
    find_suspect_manufacturers,
    impute_manufacturers,
)
from snapledger.models.owner_change import QUERY_BASE_DAY, score_owner_changes
from snapledger.models.party_master import (
    ENTRIES,
    PARTIES,
    merge_snapshots,
    record_review_metrics,
)
from snapledger.models.party_match import (
    FEATURES,
    QUERY_TEST_START,
    score_pairs,
    train_matcher,
    with_features,
)
from snapledger.operators.graphs import with_components
from snapledger.operators.snapshots import Calendar, with_snapshot_date
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table
from snapledger.views import select_entries
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    make_df,
    make_raw_row,
    read_table_rows,
)

DAY = dt.date(2024, 1, 1)


def compute_roc_auc(labeled_scores):
    positives, negatives = (
        [score for score, label in labeled_scores if label == target]
        for target in (True, False)
    )
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def collect_scores_by(key_column, scored_df):
    return {row[key_column]: row["score"] for row in collect_dicts(scored_df)}


def make_fleet_snapshot(spark, *type_counts):
    """Build a single snapshot from (aircraft count, manufacturer, model) tuples."""
    aircraft = [
        {"manufacturer": manufacturer, "type_aircraft": model}
        for count, manufacturer, model in type_counts
        for _ in range(count)
    ]
    rows = [
        make_raw_row(DAY, registration=f"F-{index}", **fields)
        for index, fields in enumerate(aircraft)
    ]
    return make_df(spark, "registry_raw", rows)


@pytest.fixture(scope="module")
def matcher(spark, sample_dir):
    pairs_df = read_table(spark, sample_dir, "party_pairs")
    return train_matcher(
        with_features(pairs_df.filter(f"date(reviewed_at) < DATE '{QUERY_TEST_START}'"))
    )


def test_pair_scores_meet_auc_threshold_on_held_out_pairs(spark, sample_dir, tmp_path):
    store = Store(spark, tmp_path)
    labels = {
        row["pair_id"]: row["same_party"]
        for row in read_table_rows(sample_dir, "party_pairs")
    }
    scored_rows = collect_dicts(
        score_pairs(
            store, read_table(spark, sample_dir, "party_pairs"), QUERY_TEST_START
        )
    )
    auc = compute_roc_auc(
        [
            (row["score"], labels[row["pair_id"]])
            for row in scored_rows
            if row["subset"] == "test"
        ]
    )
    assert auc >= 0.85
    assert store.marks["quality:pair_scores"]["auc"] == pytest.approx(auc, abs=0.01)


def test_pair_scores_are_symmetric_and_ignore_test_labels(spark, awkward_dir, tmp_path):
    pairs_df = read_table(spark, awkward_dir, "party_pairs")
    flipped_test_labels = expr(
        f"if(date(reviewed_at) < DATE '{QUERY_TEST_START}', same_party, 1 - same_party)"
    )
    swapped_df = pairs_df.toDF(
        "pair_id",
        "name_b",
        "address_b",
        "name_a",
        "address_a",
        "same_party",
        "reviewed_at",
    )
    scored_df = score_pairs(Store(spark, tmp_path / "a"), pairs_df, QUERY_TEST_START)
    rescored_df = score_pairs(
        Store(spark, tmp_path / "b"),
        swapped_df.withColumn("same_party", flipped_test_labels),
        QUERY_TEST_START,
    )

    assert collect_scores_by("pair_id", rescored_df) == pytest.approx(
        collect_scores_by("pair_id", scored_df), abs=1e-9
    )
    assert all(
        0 <= score <= 1 for score in collect_scores_by("pair_id", scored_df).values()
    )
    expected_subsets = [
        (
            (
                row["pair_id"],
                "train" if row["reviewed_at"].date() < QUERY_TEST_START else "test",
            )
            if row["same_party"] in (0, 1) and row["reviewed_at"]
            else (row["pair_id"], "open")
        )
        for row in read_table_rows(awkward_dir, "party_pairs")
    ]
    assert_same_rows(scored_df.select("pair_id", "subset"), expected_subsets)


def test_owner_change_scores_meet_auc_threshold_and_ignore_future_snapshots(
    spark, sample_dir, tmp_path
):
    raw_df = read_table(spark, sample_dir, "registry_raw")
    store = Store(spark, tmp_path / "a")
    scored_df = score_owner_changes(store, raw_df, QUERY_BASE_DAY)
    auc = compute_roc_auc(
        [(row["score"], row["changed"]) for row in collect_dicts(scored_df)]
    )
    assert auc >= 0.6
    assert store.marks["quality:sale_scores"]["auc"] == pytest.approx(auc, abs=0.01)

    as_of_df = with_snapshot_date(raw_df).filter(
        f"snapshot_date <= DATE '{QUERY_BASE_DAY}'"
    )
    as_of_scored_df = score_owner_changes(
        Store(spark, tmp_path / "b"), as_of_df, QUERY_BASE_DAY
    )
    assert collect_scores_by("registration", as_of_scored_df) == pytest.approx(
        collect_scores_by("registration", scored_df), abs=1e-9
    )


def test_owner_change_labels(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "registry_raw")
    owners_by_date = defaultdict(lambda: defaultdict(set))
    for row in collect_dicts(
        select_entries(raw_df).dropna(subset=["registration", "owner_lessor"])
    ):
        owners_by_date[row["snapshot_date"]][row["registration"]].add(
            row["owner_lessor"]
        )
    base = owners_by_date[
        max(date for date in owners_by_date if date <= QUERY_BASE_DAY)
    ]
    latest = owners_by_date[max(owners_by_date)]
    scored_df = score_owner_changes(Store(spark, tmp_path), raw_df, QUERY_BASE_DAY)
    assert_same_rows(
        scored_df.filter("score BETWEEN 0 AND 1").drop("score"),
        [
            (
                registration,
                not owners & latest[registration] if registration in latest else None,
            )
            for registration, owners in base.items()
        ],
    )


def test_manufacturers_are_predicted_for_new_aircraft(
    spark, data_dir, sample_dir, tmp_path
):
    raw_df = read_table(spark, data_dir, "registry_raw")
    store = Store(spark, tmp_path)
    rows = collect_dicts(select_entries(raw_df))
    first_date, last_date = (
        agg(row["snapshot_date"] for row in rows) for agg in (min, max)
    )
    first_snapshot = [row for row in rows if row["snapshot_date"] == first_date]
    recorded_manufacturers = defaultdict(set)
    for row in rows:
        if (
            row["snapshot_date"] == last_date
            and row["registration"]
            and row["type_aircraft"]
        ):
            recorded_manufacturers[row["registration"], row["type_aircraft"]].update(
                filter(None, [row["manufacturer"]])
            )

    predictions = collect_dicts(impute_manufacturers(store, raw_df))
    known_registrations = {row["registration"] for row in first_snapshot}
    assert_same_rows(
        [list(row.values())[:3] for row in predictions],
        [(*key, key[0] not in known_registrations) for key in recorded_manufacturers],
    )
    training_labels = {
        row["manufacturer"]
        for row in first_snapshot
        if row["manufacturer"] and row["type_aircraft"]
    }
    assert all(
        row["predicted_manufacturer"] in training_labels and 0 < row["confidence"] < 1
        for row in predictions
    )
    if data_dir == sample_dir:
        labeled_predictions = [
            (row, recorded_manufacturers[row["registration"], row["type_aircraft"]])
            for row in predictions
            if row["is_new"]
        ]
        is_correct = [
            row["predicted_manufacturer"] in labels
            for row, labels in labeled_predictions
            if labels
        ]
        assert store.marks["quality:predicted_manufacturers"][
            "accuracy"
        ] == pytest.approx(sum(is_correct) / len(is_correct))
        assert sum(is_correct) / len(is_correct) >= 0.6


def test_missing_and_outlier_manufacturers_get_suggested_corrections(spark):
    types_with_majority = [
        (20, "Robin", "DR 400"),
        (1, "Socata", "DR 400"),
        (1, "", "DR-400 B"),
        (1, "ROBIN", "DR 400"),
    ]
    raw_df = make_fleet_snapshot(
        spark, *types_with_majority, (2, "X", "T1"), (1, "Y", "T1")
    )
    assert_same_rows(
        find_suspect_manufacturers(raw_df).select(
            "registration", "finding", "predicted_manufacturer"
        ),
        [
            ("F-20", "doubtful", "Robin"),
            ("F-21", "missing", "Robin"),
            ("F-22", "respelled", "Robin"),
        ],
    )


def test_type_catalog_merges_spelling_variants_but_not_similar_manufacturers(spark):
    raw_df = make_fleet_snapshot(
        spark,
        *[
            (6, "Robin Aéro", "DR 400"),
            (1, "AERO ROBIN", "dr-400"),
            (1, "Robin Aera", "DR400"),
            (1, None, "DR 400"),
        ],
        *[
            (2, "ROBIN  AERO", "DR400/180 R"),
            (3, "Bell", "47"),
            (2, "Belt", "47"),
            (1, "", "47"),
            (1, "Bell", None),
        ],
    )
    assert_same_rows(
        build_type_catalog(raw_df).select(
            "manufacturer",
            "family",
            "variant",
            "spellings",
            "aircraft",
            "current_aircraft",
        ),
        [
            ("Robin Aéro", "DR 400", None, 4, 9, 9),
            ("Robin Aéro", "DR 400", "180 R", 1, 2, 2),
            ("Bell", "47", None, 1, 3, 3),
            ("Belt", "47", None, 1, 2, 2),
            (None, "47", None, 1, 1, 1),
            ("Bell", None, None, 1, 1, 1),
        ],
    )


def test_type_catalog_normalizes_typos_and_manufacturer_prefix_but_not_numbers(spark):
    raw_df = make_fleet_snapshot(
        spark,
        *[
            (6, "Socata", "Rallye 100"),
            (1, "Socata", "Ralye 100"),
            (1, "Socata", "Rallye 110"),
        ],
        (1, "Other", "Ralye 1"),
        *[
            (5, "Cessna", "172 Skyhawk"),
            (1, "Cessna", "Cessna 172 Skyhawk"),
            (1, "Cessna", "172 Skyhaw"),
        ],
        (1, "Cessna", "Cessna"),
    )
    assert_same_rows(
        build_type_catalog(raw_df).select(
            "manufacturer", "family", "variant", "aircraft"
        ),
        [
            ("Socata", "RALLYE 100", None, 7),
            ("Socata", "RALLYE 110", None, 1),
            ("Other", "RALYE 1", None, 1),
            ("Cessna", "172", "SKYHAWK", 7),
            ("Cessna", "CESSNA", None, 1),
        ],
    )


def test_every_type_spelling_has_one_catalog_entry(spark, awkward_dir):
    rows = read_table_rows(awkward_dir, "registry_raw")
    rows += [
        make_raw_row(DAY, type_aircraft="No mark"),
        make_raw_row(DAY, type_aircraft="No date") | {"day": "32"},
    ]
    spellings = {(row["constructeur"] or None, row["modele"] or None) for row in rows}
    aliases_df = build_type_aliases(make_df(spark, "registry_raw", rows))
    assert_same_rows(aliases_df.select("manufacturer", "type_aircraft"), spellings)


def test_older_entries_at_same_address_do_not_prevent_match(
    spark, matcher, tmp_path, monkeypatch
):
    # The parties are synthetic. A tile size of two forces the block to span multiple tiles.
    monkeypatch.setattr(party_master, "_TILE_MEMBERS", 2)
    store = Store(spark, tmp_path)
    next_day = DAY.replace(day=2)
    first_seen_by_name = {
        "Marc": DAY,
        "Henriette": DAY,
        "Ursula": DAY,
        "Eloise": next_day,
        "Elodsa": next_day,
    }
    rows = [
        make_raw_row(
            day,
            owner_lessor=f"DUPONTEL {name}",
            owner_address="1 rue Haute, 75001 Ville",
        )
        for name, day in first_seen_by_name.items()
    ]
    merge_snapshots(
        store, make_df(spark, "registry_raw", rows), [DAY, next_day], matcher
    )
    party_ids = {
        row["name"]: row["party_id"] for row in collect_dicts(store.read(ENTRIES))
    }
    assert (
        party_ids["DUPONTEL Eloise"] == party_ids["DUPONTEL Elodsa"]
        and len(set(party_ids.values())) == 4
    )


def test_edge_count_is_linear_for_name_with_many_addresses(
    spark, tmp_path, monkeypatch
):
    edge_counts = []

    def with_components_spy(nodes, node, edges):
        edge_counts.append(edges.count())
        return with_components(nodes, node, edges)

    monkeypatch.setattr(party_master, "with_components", with_components_spy)
    # The party and the model weights are synthetic.
    name_based_model = LogisticModel(
        -4.0, dict(zip(FEATURES, (2.5, 4.0, 2.0, -0.5, 0.3, -0.1, 0.0)))
    )
    rows = [
        make_raw_row(
            DAY,
            owner_lessor=name,
            owner_address=f"{street_number} rue Haute, 75001 Ville",
        )
        for street_number, name in enumerate(["GRANDBAIL SA", "GRANDBAIL SAS"] * 100)
    ]
    store = Store(spark, tmp_path)
    merge_snapshots(
        store, make_df(spark, "registry_raw", rows), [DAY], name_based_model
    )
    assert_same_rows(store.read(PARTIES).select("spellings", "mentions"), [(2, 200)])
    assert sum(edge_counts) < 2 * len(rows)


def test_party_clusters_match_brute_force_scoring_within_blocks(
    spark, tmp_path, monkeypatch
):
    def share_blocking_key(a, b):
        name_tokens, address_tokens = (
            [sorted(entry[field].split()) for entry in (a, b)]
            for field in ("form", "place")
        )
        patterns = [
            {
                normalized_name[:i] + "*" + normalized_name[i + skip :]
                for i in range(len(normalized_name) + 1)
                for skip in (0, 1)
            }
            for normalized_name in (a["form"], b["form"])
        ]
        same_address_block = (
            address_tokens[0]
            and address_tokens[0] == address_tokens[1]
            and set(name_tokens[0]) & set(name_tokens[1])
        )
        return (
            name_tokens[0] == name_tokens[1]
            or patterns[0] & patterns[1]
            or same_address_block
        )

    # The parties and weights are synthetic. The first model needs the address to match; the second can match some
    # pairs on name alone, and runs against entries that the first left unmerged.
    models = [
        LogisticModel(-5.0, dict(zip(FEATURES, (1.0, 1.0, 1.0, 1.0, 3.0, 0.5, -1.0)))),
        LogisticModel(
            -3.0, dict(zip(FEATURES, (1.0, 0.5, 2.0, 1.5, 1.0, -0.25, 0.75)))
        ),
    ]
    monkeypatch.setattr(party_master, "_TILE_MEMBERS", 2)
    surnames = ["DUPONTEL", "Marchandise", "Vigoureux", "Bel"]
    templates = [
        "{} Eloise",
        "Éloise {}",
        "{} Elodse",
        "{} ELOISE.",
        "{} Marc",
        "{}",
        "{}!",
        "{}s",
    ]
    addresses = [
        None,
        "1 rue Haute, 75001 Ville",
        "Ville 75001, 1 rue Haute",
        "2 rue Haute, 75001 Ville",
        "9 quai Bas",
    ]
    parties = random.Random(3).sample(
        [
            (template.format(surname), address)
            for surname in surnames
            for template in templates
            for address in addresses
        ],
        90,
    )
    pairs = [(*a, *b) for a, b in itertools.product(parties, repeat=2)]
    features_df = with_features(
        make_df(
            spark,
            "name_a string, address_a string, name_b string, address_b string",
            pairs,
        )
    )

    store, expected = Store(spark, tmp_path), {}
    for date, model, new_entries in zip(
        (DAY, DAY.replace(day=2)), models, (parties[:70], parties[70:])
    ):
        rows = [
            make_raw_row(date, owner_lessor=name, owner_address=address)
            for name, address in new_entries
        ]
        merge_snapshots(store, make_df(spark, "registry_raw", rows), [date], model)
        stored_entries = {
            (row["name"], row["address"]): row
            for row in collect_dicts(store.read(ENTRIES))
        }
        expected |= {entry: stored_entries[entry]["entry_id"] for entry in new_entries}
        for pair in collect_dicts(
            features_df.filter(model.probability() >= party_master.MATCH_THRESHOLD)
        ):
            a, b = ((pair[f"name_{side}"], pair[f"address_{side}"]) for side in "ab")
            if (
                a in new_entries
                and b in stored_entries
                and share_blocking_key(stored_entries[a], stored_entries[b])
            ):
                older_id, newer_id = sorted((expected[a], expected[b]))
                expected = {
                    entry: older_id if party_id == newer_id else party_id
                    for entry, party_id in expected.items()
                }
        assert {
            entry: row["party_id"] for entry, row in stored_entries.items()
        } == expected
        assert 10 < len(set(expected.values())) < len(expected) - 10


def test_party_ids_are_stable_and_merge_keeps_older_id(spark, matcher, tmp_path):
    store = Store(spark, tmp_path)
    shared_address = "1 rue Haute, 75001 Ville"

    # The parties are synthetic.
    def merge_parties(day, *parties):
        date = DAY.replace(day=day)
        raw_df = make_df(
            spark,
            "registry_raw",
            [
                make_raw_row(date, owner_lessor=name, owner_address=address)
                for name, address in parties
            ],
        )
        merge_snapshots(store, raw_df, [date], matcher)
        return {
            row["name"]: row["party_id"] for row in collect_dicts(store.read(ENTRIES))
        }

    day1_ids = merge_parties(
        1,
        ("DUPONTEL Éloise", shared_address),
        ("DUPONTEL Éloise", shared_address),
        ("DUPONTEL Marc", shared_address),
    )
    day2_ids = merge_parties(
        2, ("Eloise Dupontel", None), ("DUPONDEL Élodse", "9 quai Bas, 69002 Bourg")
    )
    assert (
        day2_ids["Eloise Dupontel"]
        == day2_ids["DUPONTEL Éloise"]
        == day1_ids["DUPONTEL Éloise"]
    )
    assert len(set(day2_ids.values())) == 3

    day3_ids = merge_parties(3, ("DUPONDEL Éloise", "9 quai Bas, 69002 Bourg"))
    assert merge_parties(3, ("Ignored, as the day was merged", None)) == day3_ids
    assert_same_rows(
        store.read(PARTIES).select("party_id", "name", "address", "mentions"),
        [
            (
                day1_ids["DUPONTEL Éloise"],
                "DUPONTEL Éloise",
                "9 quai Bas, 69002 Bourg",
                5,
            ),
            (day1_ids["DUPONTEL Marc"], "DUPONTEL Marc", shared_address, 1),
        ],
    )


def test_party_master_built_from_register_matches_held_out_reviews(
    spark, sample_dir, matcher, tmp_path
):
    store = Store(spark, tmp_path)
    raw_df = read_table(spark, sample_dir, "registry_raw")
    merge_snapshots(store, raw_df, Calendar.of(raw_df).dates, matcher)
    pairs_df = read_table(spark, sample_dir, "party_pairs")
    record_review_metrics(
        store,
        pairs_df.filter(f"date(reviewed_at) >= DATE '{QUERY_TEST_START}'"),
        matcher,
    )
    metrics = store.marks["quality:parties"]
    assert (
        metrics["pairs"] >= 20
        and metrics["precision"] >= 0.9
        and metrics["recall"] >= 0.85
    )


def test_party_master_built_from_pairs_matches_held_out_reviews(
    spark, sample_dir, matcher, tmp_path
):
    reviewed_pairs = [
        row for row in read_table_rows(sample_dir, "party_pairs") if row["reviewed_at"]
    ]
    held_out_pairs = [
        row for row in reviewed_pairs if row["reviewed_at"].date() >= QUERY_TEST_START
    ]
    entry_pairs = [
        [(pair[f"name_{side}"], pair[f"address_{side}"] or None) for side in "ab"]
        for pair in held_out_pairs
    ]
    rows = [
        make_raw_row(DAY, owner_lessor=name, owner_address=address)
        for pair in entry_pairs
        for name, address in pair
    ]
    store = Store(spark, tmp_path)
    merge_snapshots(store, make_df(spark, "registry_raw", rows), [DAY], matcher)

    party_ids = {
        (row["name"], row["address"]): row["party_id"]
        for row in collect_dicts(store.read(ENTRIES))
    }
    is_correct = [
        (party_ids[a] == party_ids[b]) == pair["same_party"]
        for (a, b), pair in zip(entry_pairs, held_out_pairs)
    ]
    assert sum(is_correct) / len(is_correct) >= 0.9
