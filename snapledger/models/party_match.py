"""Train a classifier on reviewed pairs to predict whether two name and address entries are the same party."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, split

from snapledger.functions.text import (
    jaccard,
    plain_form,
    postcode,
    sorted_words,
    trigrams,
)
from snapledger.models.logistic import LogisticModel, fit_logistic, publish_scores
from snapledger.session import materialize, new_scratch_path
from snapledger.sources.store import Store
from snapledger.sources.tables import read_table

PAIR_SCORES = "pair_scores"

# The named query trains on the pairs reviewed before this date and tests on the rest.
QUERY_TEST_START = datetime.date(2024, 10, 1)

NAME_FEATURES = ("within_one_edit", "within_two_edits", "name_trigrams", "name_words")
ADDRESS_FEATURES = ("address_trigrams", "same_postcode", "address_missing")
FEATURES = (*NAME_FEATURES, *ADDRESS_FEATURES)
_SIMILARITY_FEATURES = tuple(name for name in FEATURES if name != "address_missing")

# Features depend only on normalized text and postcodes, except that names up to this length are also compared verbatim.
MAX_EXACT_NAME_LENGTH = 4


def with_features(pairs: DataFrame) -> DataFrame:
    """Add FEATURES computed from name_a, address_a, name_b and address_b. All features are symmetric in a and b."""
    normalized_cols = {
        f"plain_{field}_{side}": plain_form(f"{field}_{side}")
        for field in ("name", "address")
        for side in "ab"
    }
    normalized_cols |= {
        f"postcode_{side}": postcode(f"address_{side}") for side in "ab"
    }
    return with_features_from_normalized(pairs.withColumns(normalized_cols)).drop(
        *normalized_cols
    )


def with_features_from_normalized(
    pairs: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the features in `feature_names` to pairs that are already normalized.

    NAME_FEATURES require `name` and `plain_name`, the others `plain_address` and `postcode`, each suffixed _a and _b.
    """
    with_words = pairs.withColumns(
        {f"words_{side}": sorted_words(f"plain_name_{side}") for side in "ab"}
    )

    def within_edit_distance(edits: int) -> str:
        is_close = f"levenshtein(plain_name_a, plain_name_b, {edits}) >= 0 OR levenshtein(words_a, words_b, {edits}) >= 0"
        return f"least(length(words_a), length(words_b)) > {2 * edits} AND ({is_close}) OR name_a = name_b"

    features = {
        "within_one_edit": expr(within_edit_distance(1)),
        "within_two_edits": expr(within_edit_distance(2)),
        "name_trigrams": jaccard(trigrams("words_a"), trigrams("words_b")),
        "name_words": jaccard(split("words_a", " "), split("words_b", " ")),
        "address_trigrams": jaccard(
            trigrams("plain_address_a"), trigrams("plain_address_b")
        ),
        "same_postcode": expr("postcode_a = postcode_b"),
        "address_missing": expr("plain_address_a = '' OR plain_address_b = ''"),
    }
    cast_exprs = (
        f"round(coalesce(double({name}), 0), 2) AS {name}" for name in feature_names
    )
    return with_words.withColumns(
        {name: features[name] for name in feature_names}
    ).selectExpr(*pairs.columns, *cast_exprs)


def train_matcher(pair_features: DataFrame) -> LogisticModel:
    """Fit the matcher on pairs whose `same_party` is 0 or 1. If there are none, only the similarity prior applies."""
    labelled = pair_features.filter("same_party IN (0, 1)")
    return fit_logistic(
        labelled, FEATURES, "same_party", dict.fromkeys(_SIMILARITY_FEATURES, 1.0)
    )


def score_pairs(store: Store, pairs: DataFrame, test_start: datetime.date) -> DataFrame:
    """Train on the pairs reviewed before `test_start`, score all pairs, and evaluate on those reviewed since."""
    split_expr = f"""
        CASE WHEN same_party IN (0, 1) AND reviewed_at < TIMESTAMP_NTZ '{test_start}' THEN 'train'
             WHEN same_party IN (0, 1) AND reviewed_at IS NOT NULL THEN 'test'
             ELSE 'open' END AS subset"""
    pair_features = materialize(
        with_features(pairs).selectExpr("pair_id", split_expr, "same_party", *FEATURES)
    )
    model = train_matcher(pair_features.filter("subset = 'train'"))
    scores = pair_features.select(
        "pair_id", "subset", model.probability().alias("score"), "same_party"
    )
    return publish_scores(
        store, PAIR_SCORES, scores, "if(subset = 'test', same_party = 1, NULL)", model
    )


def party_match_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match probability for each pair of entries."""
    store = Store(spark, new_scratch_path(spark, "model"))
    return score_pairs(
        store, read_table(spark, data_dir, "party_pairs"), QUERY_TEST_START
    ).drop("same_party")
