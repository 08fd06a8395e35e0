"""Incremental entity resolution into a master table of parties, with ids that stay stable as snapshots are merged.

An entry is a raw name and address from the register. A party is a cluster of entries and takes the id of its oldest
entry. When a new entry links two parties, the older id survives, and the entries table still maps the retired id to
the surviving one. Parties are never split.
"""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, struct

from snapledger.functions.columns import with_pushdown_barrier
from snapledger.functions.text import plain_form, postcode, sorted_words
from snapledger.models.logistic import LogisticModel
from snapledger.models.party_match import (
    ADDRESS_FEATURES,
    MAX_EXACT_NAME_LENGTH,
    NAME_FEATURES,
    QUERY_TEST_START,
    train_matcher,
    with_features,
    with_features_from_normalized,
)
from snapledger.operators.graphs import with_components
from snapledger.operators.groups import with_group_aggregates
from snapledger.operators.ids import with_deterministic_ids
from snapledger.operators.similarity import build_spelling_blocks
from snapledger.operators.snapshots import Calendar, filter_by_dates
from snapledger.session import materialize, new_scratch_path
from snapledger.sources.store import Transaction, Store
from snapledger.sources.tables import read_table
from snapledger.views import extract_party_mentions, with_normalized_name

log = logging.getLogger(__name__)

ENTRIES, PARTIES = "party_entries", "parties"
_ENTRY_SCHEMA = (
    "entry_id bigint, party_id bigint, name string, address string, mentions bigint, first_date date, "
    "last_date date, form string, place string"
)

# A false positive merges two parties permanently, so the threshold is above 0.5.
MATCH_THRESHOLD = 0.7

# New members of a large block are salted into tiles of about this size to spread the comparisons across tasks.
_TILE_MEMBERS = 256

# Maps each feature input column to its field in the match signature (the `look` struct).
_NAME_FORMS = {"name": "spelling.exact_name", "plain_name": "spelling.form"}
_ADDRESS_FORMS = {"plain_address": "place", "postcode": "postcode"}

# Projects a matched pair to a graph edge.
_EDGE_COLUMNS = ("array(a.id, b.id) AS ids", "a.party AS source", "b.party AS target")


def merge_snapshots(
    store: Store, raw: DataFrame, dates: Sequence[datetime.date], matcher: LogisticModel
) -> None:
    """Merge the snapshots for `dates` into the party master, skipping any already merged. Any order is accepted."""
    with store.change() as txn:
        txn.create(ENTRIES, _ENTRY_SCHEMA)
        merged_dates = set(txn.marks.get("party_dates", []))
        pending_dates = [date for date in dates if date.isoformat() not in merged_dates]
        if txn.has(PARTIES) and not pending_dates:
            return
        txn.replace(
            ENTRIES,
            _merge_mentions(
                txn,
                extract_party_mentions(filter_by_dates(raw, pending_dates)),
                matcher,
            ),
            last_id="max(entry_id)",
        )
        txn.replace(PARTIES, build_golden_records(txn.read(ENTRIES)))
        txn.marks["party_dates"] = sorted(
            merged_dates | {date.isoformat() for date in pending_dates}
        )


def build_golden_records(entries: DataFrame) -> DataFrame:
    """Return one row per party, with its most frequent name and its latest address."""
    aggregates = [
        expr("sum(mentions) AS mentions"),
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
    ]
    recency = "if(address IS NULL, NULL, struct(-unix_date(last_date) AS age, -mentions AS rarity, address))"
    return (
        entries.groupBy("party_id", "name")
        .agg(expr(f"min({recency}) AS latest"), *aggregates)
        .groupBy("party_id")
        .agg(
            expr("min(struct(-mentions AS rarity, name)).name AS name"),
            expr("min(latest).address AS address"),
            expr("count(*) AS spellings"),
            *aggregates,
        )
    )


def record_review_metrics(
    store: Store, pairs: DataFrame, matcher: LogisticModel
) -> None:
    """Measure the master's precision and recall on reviewed pairs, and keep them in the mark 'quality:parties'.

    Reviewers also see spellings that no snapshot has. Those are merged into a trial copy of the master first.
    """
    labelled = pairs.filter("same_party IN (0, 1)")
    unpivot_expr = "stack(2, name_a, nullif(address_a, ''), name_b, nullif(address_b, '')) AS (name, address)"
    temp_entries = materialize(
        _merge_mentions(
            store,
            labelled.selectExpr("current_date() AS snapshot_date", unpivot_expr),
            matcher,
        )
    )
    for side in "ab":
        party_lookup = temp_entries.selectExpr(
            "struct(name, address) AS entry", f"party_id AS party_{side}"
        )
        join_key = expr(
            f"struct(name_{side} AS name, nullif(address_{side}, '') AS address)"
        )
        labelled = labelled.withColumn("entry", join_key).join(party_lookup, "entry")
    true_positives = "count_if(party_a = party_b AND same_party = 1)"
    metrics = labelled.selectExpr(
        "count(*) AS pairs",
        f"try_divide({true_positives}, count_if(party_a = party_b)) AS precision",
        f"try_divide({true_positives}, count_if(same_party = 1)) AS recall",
    ).first()
    with store.change() as txn:
        txn.marks[f"quality:{PARTIES}"] = metrics.asDict()
    log.info("Held-out quality of %s: %s", PARTIES, metrics.asDict())


def _merge_mentions(
    store: Store | Transaction, mentions: DataFrame, matcher: LogisticModel
) -> DataFrame:
    """Combine the stored entries with `mentions` (name, address, snapshot_date) and assign each entry a party_id."""
    last_id = max(
        (part.measures["last_id"] for part in store.parts(ENTRIES)), default=0
    )
    entries = materialize(_upsert_entries(store.read(ENTRIES), mentions, last_id))
    clustered = with_components(
        entries, "party", _find_match_edges(entries, last_id, matcher)
    )
    return clustered.selectExpr(
        "* EXCEPT (party, component, component_rows)", "component AS party_id"
    )


def _upsert_entries(
    existing: DataFrame, mentions: DataFrame, last_id: int
) -> DataFrame:
    """Upsert `mentions` into the existing entries. Each new entry starts as its own `party`.

    Only new entries are normalized. Ids increase over time, so a connected component's smallest id is its oldest party.
    """
    incoming = mentions.selectExpr(
        "name",
        "address",
        "1L AS mentions",
        "snapshot_date AS first_date",
        "snapshot_date AS last_date",
    )
    agg_funcs = {
        "entry_id": "min",
        "party_id": "min",
        "mentions": "sum",
        "first_date": "min",
        "last_date": "max",
    }
    agg_funcs |= {"form": "min", "place": "min"}
    # Pre-aggregate the mentions to keep the existing entries' string columns out of that large aggregation.
    combined = existing.unionByName(
        _aggregate_by_entry(incoming, agg_funcs), allowMissingColumns=True
    )
    entries = materialize(_aggregate_by_entry(combined, agg_funcs))
    new_entries = with_normalized_name(
        entries.filter("entry_id IS NULL").withColumn("place", plain_form("address")),
        "name",
        "form",
    )
    value_cols = ["name", "address", "mentions", "last_date", "form", "place"]
    with_ids = with_deterministic_ids(
        materialize(new_entries), "first_date", value_cols, last_id
    )
    return (
        entries.filter("entry_id IS NOT NULL")
        .unionByName(
            with_ids.selectExpr("id AS entry_id", "id AS party_id", "* EXCEPT (id)")
        )
        .withColumnRenamed("party_id", "party")
    )


def _aggregate_by_entry(rows: DataFrame, agg_funcs: dict[str, str]) -> DataFrame:
    aggregates = (
        expr(f"{func}({name}) AS {name}")
        for name, func in agg_funcs.items()
        if name in rows.columns
    )
    return rows.groupBy("name", "address").agg(*aggregates)


def _find_match_edges(
    entries: DataFrame, last_id: int, matcher: LogisticModel
) -> DataFrame:
    """Return edges that produce the same clusters as scoring each new entry against every member of its blocks.

    A block groups entries whose names are spelling variants, or that share an address and a name token. Entries with
    identical feature inputs share a match signature (`look`), and only one representative is scored. If it matches
    anything, so do the others, which puts them all in the same party.

    Names are scored first. Their signatures are paired only if the address features could change the result, so a name
    that matches itself regardless of address costs one edge per address instead of one score per pair of addresses.
    """
    spelling = expr(
        f"struct(form, if(length(form) <= {MAX_EXACT_NAME_LENGTH}, name, NULL) AS exact_name) AS spelling"
    )
    with_signature = entries.withColumn(
        "look", struct(spelling, "place", postcode("address").alias("postcode"))
    )
    signatures = materialize(
        with_signature.groupBy("look").agg(
            expr("min(entry_id) AS id"),
            expr("min(party) AS party"),
            expr(f"max(entry_id) > {last_id} AS is_new"),
            expr("count(*) > 1 AS is_shared"),
        )
    )
    members = signatures.selectExpr(
        "look.spelling", "struct(look.*, id, party, is_new, is_shared) AS member"
    )
    name_pairs = materialize(_candidate_name_pairs(signatures, matcher))
    candidates = (
        _candidate_pairs_by_name(members, name_pairs.filter("NOT is_sure"))
        .union(_candidate_pairs_by_address(members))
        .distinct()
    )
    pair_features = with_features_from_normalized(
        _with_normalized_columns(candidates, _NAME_FORMS | _ADDRESS_FORMS)
    )
    matches = pair_features.withColumn(
        "score", with_pushdown_barrier(matcher.probability())
    ).filter(f"score >= {MATCH_THRESHOLD}")
    edges = materialize(
        matches.selectExpr(*_EDGE_COLUMNS).union(
            _name_only_match_edges(members, name_pairs.filter("is_sure"))
        )
    )
    matched_signatures = signatures.filter("is_shared").join(
        edges.selectExpr("explode(ids) AS id"), "id", "left_semi"
    )
    equivalent_entries = with_signature.join(
        matched_signatures.selectExpr("look", "party AS source"), "look"
    )
    return edges.select("source", "target").union(
        equivalent_entries.select("source", "party")
    )


def _with_normalized_columns(
    pairs: DataFrame, field_mapping: dict[str, str]
) -> DataFrame:
    columns = (
        f"{side}.{field} AS {name}_{side}"
        for side in "ab"
        for name, field in field_mapping.items()
    )
    return pairs.selectExpr("*", *columns)


def _candidate_name_pairs(signatures: DataFrame, matcher: LogisticModel) -> DataFrame:
    """Return name pairs that could match, where `a` has a new signature and `b` is the same name or a spelling variant.

    `is_sure` is true if the pair matches regardless of address. A name takes its `id` and `party` from its new
    signatures, if it has any.
    """
    names = materialize(
        signatures.groupBy("look.spelling").agg(
            *(
                expr(f"coalesce(min(if(is_new, {key}, NULL)), min({key})) AS {key}")
                for key in ("id", "party")
            ),
            expr("bool_or(is_new) AS is_new"),
            expr("count(*) > 1 OR bool_or(is_shared) AS is_shared"),
            expr("count_if(is_new) AS new_looks"),
        )
    ).selectExpr("spelling.form", "struct(*) AS member")
    pairs = _pairs_in_blocks(
        names.join(build_spelling_blocks(names.select("form").distinct()), "form")
    ).distinct()
    lower, upper = matcher.probability_bounds(ADDRESS_FEATURES)
    return (
        with_features_from_normalized(
            _with_normalized_columns(pairs, _NAME_FORMS), NAME_FEATURES
        )
        .withColumn(
            "score",
            with_pushdown_barrier(
                struct(lower.alias("least"), upper.alias("greatest"))
            ),
        )
        .filter(f"score.greatest >= {MATCH_THRESHOLD}")
        .selectExpr("a", "b", f"score.least >= {MATCH_THRESHOLD} AS is_sure")
    )


def _name_only_match_edges(members: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """Return edges between names that match regardless of address, and from each name to its eligible signatures.

    A new signature is always eligible. An existing one is eligible only if the other name has a new signature.
    """
    endpoints = name_pairs.selectExpr(
        "stack(2, a, b.is_new, b, a.is_new) AS (name, meets_new)"
    )
    matched_names = endpoints.groupBy("name").agg(
        expr("bool_or(meets_new) AS meets_new")
    )
    name_member_pairs = (
        members.join(matched_names.select("name.spelling", "*"), "spelling")
        .filter("member.is_new OR meets_new")
        .selectExpr("name AS a", "member AS b")
    )
    return name_pairs.selectExpr(*_EDGE_COLUMNS).union(
        name_member_pairs.selectExpr(*_EDGE_COLUMNS)
    )


def _candidate_pairs_by_name(members: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """For each name pair, pair the new signatures of either name with all signatures of the other."""
    blocks = (
        name_pairs.select("a", "b")
        .union(name_pairs.filter("b.is_new AND a.id != b.id").select("b", "a"))
        .selectExpr(
            "*",
            "array(a.id, b.id) AS block",
            f"ceil(a.new_looks / {_TILE_MEMBERS}) AS tiles",
        )
    )
    left, right = (
        members.join(blocks.select(f"{side}.spelling", "block", "tiles"), "spelling")
        for side in "ab"
    )
    return _tiled_pairs(left, right)


def _candidate_pairs_by_address(members: DataFrame) -> DataFrame:
    """Return pairs of signatures at the same address whose names differ but share a token."""
    with_address = members.filter("member.place != ''").withColumn(
        "address", sorted_words("member.place")
    )
    addresses = with_address.groupBy("address").agg(
        expr("count(*) > 1 AND bool_or(member.is_new) AS has_pairs")
    )
    blocks = (
        with_address.join(addresses.filter("has_pairs"), "address", "left_semi")
        .withColumn("word", expr("explode(array_distinct(split(spelling.form, ' ')))"))
        .withColumn("block", concat_ws("@", "word", "address"))
    )
    return _pairs_in_blocks(blocks).filter("a.spelling != b.spelling")


def _pairs_in_blocks(members: DataFrame) -> DataFrame:
    """Generate candidate pairs of `member` values within each `block`, using `_tiled_pairs`."""
    has_pairs = "count(*) > 1 OR bool_or(member.is_shared)"
    num_tiles = expr(
        f"if({has_pairs}, ceil(count_if(member.is_new) / {_TILE_MEMBERS}), 0) AS tiles"
    )
    block_members = materialize(members.select("block", "member.id", "member"))
    tiled = materialize(
        with_group_aggregates(block_members, ["block"], ["id"], num_tiles).filter(
            "tiles > 0"
        )
    )
    return _tiled_pairs(tiled, tiled)


def _tiled_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each new member `a` of `left` with each member `b` of `right` in the same `block`.

    The join is salted into `tiles` buckets per block. Two new members are paired in one order only, and a member is
    paired with itself only if it represents multiple entries.
    """
    salt_expr = "pmod(xxhash64(member.id), tiles) AS tile"
    salted = left.filter("member.is_new").selectExpr("block", salt_expr, "member AS a")
    replicated = right.selectExpr(
        "block", "explode(sequence(0L, tiles - 1)) AS tile", "member AS b"
    )
    return (
        salted.join(replicated, ["block", "tile"])
        .filter("NOT b.is_new OR a.id > b.id OR a.id = b.id AND b.is_shared")
        .select("a", "b")
    )


def party_master_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the party master from the earlier snapshots, merge in the latest snapshot and return the result.

    The matcher is trained on the earlier reviews. The later ones are held out to measure precision and recall.
    """
    raw = read_table(spark, data_dir, "registry_raw")
    store = Store(spark, new_scratch_path(spark, "parties"))
    pairs = read_table(spark, data_dir, "party_pairs")
    is_held_out = expr(f"date(reviewed_at) >= DATE '{QUERY_TEST_START}'")
    matcher = train_matcher(with_features(pairs.filter(~is_held_out)))
    dates = Calendar.of(raw).dates
    merge_snapshots(store, raw, dates[:-1], matcher)
    merge_snapshots(store, raw, dates[-1:], matcher)
    record_review_metrics(store, pairs.filter(is_held_out), matcher)
    return store.read(PARTIES)
