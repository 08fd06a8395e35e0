"""Logistic regression, fitted with Spark ML and applied as a native column expression."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.columns import sql_column_list
from snapledger.session import materialize
from snapledger.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        return self._probability({})

    def probability_bounds(
        self, unknown_features: Sequence[str]
    ) -> tuple[Column, Column]:
        """Return the lower and upper probability bounds when each of `unknown_features` can range from 0 to 1."""
        lower, upper = (
            {
                name: int(sign * self.weights.get(name, 0) > 0)
                for name in unknown_features
            }
            for sign in (-1, 1)
        )
        return self._probability(lower), self._probability(upper)

    def _probability(self, overrides: Mapping[str, int]) -> Column:
        terms = "".join(
            f" + {weight!r}D * {overrides.get(name, name)}"
            for name, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({self.intercept!r}D{terms})))")


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    positive_prior: Mapping[str, float] | None = None,
) -> LogisticModel:
    """Fit a lightly regularized model, aggregating identical examples into one weighted row.

    Two synthetic examples keep the fit well defined when the training set is small or has only one class: a negative
    with all features at zero, and a positive with the feature values in `positive_prior`.
    """
    weighted = examples.groupBy(
        expr(f"double({label}) AS label"),
        expr(f"CAST(array({sql_column_list(features)}) AS ARRAY<DOUBLE>) AS features"),
    ).agg(expr("double(count(*)) AS weight"))
    positive = ", ".join(f"{(positive_prior or {}).get(name, 0)}D" for name in features)
    negative = ", ".join("0D" for _ in features)
    priors = examples.sparkSession.sql(
        f"VALUES (0D, array({negative}), 1D), (1D, array({positive}), 1D)"
    )
    training = materialize(weighted.union(priors.coalesce(1))).withColumn(
        "features", array_to_vector("features")
    )
    fitted = LogisticRegression(
        weightCol="weight", regParam=0.001, tol=1e-4, family="binomial"
    ).fit(training)
    return LogisticModel(
        fitted.intercept, dict(zip(features, fitted.coefficients.toArray().tolist()))
    )


def publish_scores(
    store: Store, table: str, scores: DataFrame, label_expr: str, model: LogisticModel
) -> DataFrame:
    """Write rows with a `score` column, along with the model and its evaluation metrics, and return the stored table.

    `label_expr` is a SQL expression that is true or false for held-out rows and null for all others. The metadata key
    'quality:`table`' stores the held-out class counts and, if both classes occur, the area under the ROC curve.
    """
    with store.change() as txn:
        class_counts = {
            "positives": f"count_if({label_expr})",
            "negatives": f"count_if(NOT ({label_expr}))",
        }
        written = txn.replace(table, scores, **class_counts)
        metrics = {**written.measures, "auc": None}
        if metrics["positives"] and metrics["negatives"]:
            held_out = (
                txn.read(table)
                .selectExpr("score", f"double({label_expr}) AS label")
                .dropna()
            )
            metrics["auc"] = BinaryClassificationEvaluator(
                rawPredictionCol="score"
            ).evaluate(held_out)
        txn.marks.update({f"quality:{table}": metrics, f"model:{table}": asdict(model)})
    log.info("Held-out quality of %s: %s", table, metrics)
    return store.read(table)
