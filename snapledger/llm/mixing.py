"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Each document gets a sampling rate, its expected number of copies. Among all rates capped at `max_repeats` that meet
every source's target word count, those with the lowest relative entropy to sampling each document once are

    rate = min(max_repeats, exp(tilt * size))

with one exponential tilt per source. A source is therefore upsampled or downsampled mostly through its long documents,
affecting as few documents as possible. The tilts minimise the convex dual, whose gradient is each source's expected
word count minus its target.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    exp,
    expr,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from snapledger.functions.columns import with_pushdown_barrier
from snapledger.llm.texts import WORD_PATTERN
from snapledger.session import (
    materialize,
    materialize_lookup_with_count,
    materialize_lookup,
)

# A source-to-weight mapping (unlisted sources get 0), or weights assigned round-robin to sorted sources (null last).
Weights = Mapping[str | None, float] | Sequence[float]

_RELATIVE_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100
_MIN_TILT = -1000.0
_PRIORITY_BINS = 4096


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """Return each row's doc_id, source, `size` in words, per-source `source_size` and `target`, `rate` and `copies`.

    A budget of `total_share` times the total word count is allocated to sources by weight. Each target is capped at
    `max_repeats` times its source's size, and the excess is redistributed. `copies` is the rate rounded up or down so
    that each source is within half a document of its target.

    A null source is treated like any other. Texts that are null or have no words get size 0 and no copies. Rows with
    the same doc_id (including null) and text are rounded the same way. Other columns are ignored, and the result is
    deterministic.
    """
    doc_sizes = materialize(docs.select("doc_id", "source", *_sampling_columns(seed)))
    plan = _with_copies(
        doc_sizes,
        _fit_sampling_params(doc_sizes, weights, total_share, max_repeats),
        max_repeats,
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` according to the copy counts from `plan_mix`, preserving all columns.

    A copy count depends only on the row and a few per-source parameters, so texts are joined only to those parameters.
    """
    source_params = _fit_sampling_params(
        materialize(docs.select(*_sampling_columns(seed))),
        weights,
        total_share,
        max_repeats,
    )
    doc_sizes = docs.select(
        struct("*").alias("row"),
        with_pushdown_barrier(struct(*_sampling_columns(seed))).alias("measures"),
    )
    plan = _with_copies(
        doc_sizes.select("row", "measures.*"), source_params, max_repeats
    )
    return plan.select(inline(array_repeat("row", col("copies").cast("int"))))


def _sampling_columns(seed: int) -> list[Column]:
    """Return a null-safe source join key, the word count, and a deterministic uniform draw strictly between 0 and 1."""
    return [
        struct("source").alias("source_key"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size"),
        (
            (shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5)
            / 2.0**52
        ).alias("draw"),
    ]


def _fit_sampling_params(
    doc_sizes: DataFrame, weights: Weights, total_share: float, max_repeats: int
) -> DataFrame:
    """Return one row per source with its size, target, tilt and rounding parameters."""
    if max_repeats < 1 or total_share < 0:
        raise ValueError(
            "max_repeats must be at least 1, and total_share must not be negative"
        )
    histogram = materialize(
        doc_sizes.groupBy("source_key", "size").agg(F.sum("size").alias("words"))
    )
    source_sizes = histogram.groupBy("source_key").agg(
        F.sum("words").alias("source_size")
    )
    targets = _with_targets(
        source_sizes.withColumn("weight", _source_weight(weights)),
        total_share,
        max_repeats,
    )
    return _with_cutoffs(
        doc_sizes, _with_tilts(histogram, targets, max_repeats), max_repeats
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        source = col("source_key.source")
        return when(source.isNull(), float(weights.get(None, 0))).otherwise(
            coalesce(weight_map[source], lit(0.0))
        )
    source_idx = (
        row_number().over(Window.orderBy(asc_nulls_last("source_key.source"))) - 1
    )
    return lit([float(weight) for weight in weights])[source_idx % len(weights)]


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate target word counts with the water-filling algorithm, given one row per source.

    Once the first sources to saturate are capped, the rest get `level` words per unit of weight. Assuming too few or
    too many saturated sources underestimates the level, so the correct level is the maximum.
    """
    saturation_window = Window.orderBy(
        try_divide("source_size", "weight"), "source_key"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity = when(col("weight") > 0, max_repeats * col("source_size")).otherwise(0)
    remaining_budget = total_share * F.sum("source_size").over(full_window) - (
        F.sum(capacity).over(saturation_window) - capacity
    )
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    target = least(
        capacity.cast("double"), col("weight") * F.max("level").over(full_window)
    )
    levels = sources.withColumn("level", try_divide(remaining_budget, remaining_weight))
    return levels.select("source_key", "source_size", target.alias("target"))


def _with_tilts(
    histogram: DataFrame, targets: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve for all tilts at once with Newton's method, aggregating the (source, size) histogram once per iteration.

    Each document belongs to one source, so the Hessian is diagonal. The rate cap makes the gradient non-smooth, so each
    source tracks a bracket around its root and falls back to bisection when a Newton step would leave it.
    """
    max_tilt = math.log(max_repeats) + 1
    state = materialize_lookup(
        targets.selectExpr(
            "*",
            f"{_MIN_TILT}D AS low",
            f"{max_tilt}D AS high",
            f"""CASE WHEN target >= {max_repeats} * source_size THEN {max_tilt}D
                     WHEN target = 0 THEN {_MIN_TILT}D ELSE 0D END AS tilt""",
        )
    )
    rate = _sampling_rate(max_repeats)
    rate_derivative = when(
        exp(col("tilt") * col("size")) <= max_repeats, rate * col("size")
    )
    state_cols = state.columns
    for _ in range(_MAX_NEWTON_STEPS):
        next_state = (
            histogram.join(state, "source_key")
            .groupBy(*state_cols)
            .agg(
                F.sum(col("words") * rate).alias("expected"),
                F.sum(col("words") * rate_derivative).alias("curvature"),
            )
            .withColumns(
                {
                    "solved": expr(
                        f"abs(expected - target) <= {_RELATIVE_TOLERANCE} * target"
                    ),
                    "newton": expr("tilt - try_divide(expected - target, curvature)"),
                    "low": expr("if(expected < target, tilt, low)"),
                    "high": expr("if(expected > target, tilt, high)"),
                }
            )
            .withColumn(
                "next",
                expr("if(low < newton AND newton < high, newton, (low + high) / 2)"),
            )
            .withColumn("tilt", expr("if(solved, tilt, next)"))
        )
        state, n_unconverged = materialize_lookup_with_count(
            next_state.select(*state_cols, "solved"), "count_if(NOT solved)"
        )
        if not n_unconverged:
            # Round to single precision to drop the low-order digits, which depend on Spark's summation order.
            return state.select(
                *targets.columns, col("tilt").cast("float").cast("double")
            )
    raise RuntimeError(f"The mixing rates didn't converge in {_MAX_NEWTON_STEPS} steps")


def _with_cutoffs(
    doc_sizes: DataFrame, source_params: DataFrame, max_repeats: int
) -> DataFrame:
    """Add order sampling cutoffs: round up by ascending priority until the document at `cutoff` would overshoot.

    One final adjustment minimises the remaining error: either a later document is also rounded up, or an earlier one is
    swapped for the one at the cutoff. `closer` is the priority of that later or earlier document.
    """
    doc_rates = _with_rates(doc_sizes, source_params, max_repeats)
    deficits = doc_rates.groupBy(*source_params.columns).agg(
        expr("target - sum(floor(rate) * size) AS needed")
    )
    candidates = materialize(
        doc_rates.filter("rate > floor(rate)")
        .groupBy("source_key", "priority")
        .agg(F.sum("size").alias("words"))
        .withColumn("bin", floor(col("priority") * _PRIORITY_BINS))
    )
    # Use bin totals to find the bin where the target is reached, so only that bin's rows need sorting.
    cutoff_bins = materialize_lookup(
        candidates.groupBy("source_key", "bin")
        .agg(F.sum("words").alias("words"))
        .join(deficits, "source_key")
        .selectExpr(
            "*",
            "needed + words - sum(words) OVER (PARTITION BY source_key ORDER BY bin) AS open",
        )
        .filter("open >= 0")
        .groupBy("source_key")
        .agg(F.max("bin").alias("bin"), F.min("open").alias("open"))
    )
    cutoffs = materialize_lookup(
        candidates.join(cutoff_bins, ["source_key", "bin"])
        .selectExpr(
            "*",
            "open - sum(words) OVER (PARTITION BY source_key ORDER BY priority) AS left",
        )
        .groupBy("source_key")
        .agg(
            expr("coalesce(min(priority) FILTER (WHERE left < 0), 2D) AS cutoff"),
            expr("coalesce(min(left) FILTER (WHERE left >= 0), min(open)) AS gap"),
            expr("min(-left) FILTER (WHERE left < 0) AS excess"),
        )
    )
    adjustments = (
        candidates.join(cutoffs, "source_key")
        .withColumn("miss", expr("abs(words - if(priority < cutoff, excess, gap))"))
        .filter("miss < gap")
        .groupBy("source_key")
        .agg(expr("min(struct(miss, priority)).priority AS closer"))
    )
    rounding_params = cutoffs.select("source_key", "cutoff").join(
        adjustments, "source_key", "left"
    )
    return materialize_lookup(source_params.join(rounding_params, "source_key", "left"))


def _sampling_rate(max_repeats: int) -> Column:
    return expr(f"if(size = 0, 0D, least({max_repeats}D, exp(tilt * size)))")


def _with_rates(
    doc_sizes: DataFrame, source_params: DataFrame, max_repeats: int
) -> DataFrame:
    """Add `rate` and the Pareto sampling `priority`, where P(priority < 0.5) equals the rate's fractional part."""
    fraction = col("rate") - floor("rate")
    reject_weight = col("draw") * (1 - fraction)
    accept_weight = fraction * (1 - col("draw"))
    doc_rates = doc_sizes.join(source_params, "source_key").withColumn(
        "rate", _sampling_rate(max_repeats)
    )
    return doc_rates.withColumn(
        "priority", reject_weight / (reject_weight + accept_weight)
    )


def _with_copies(
    doc_sizes: DataFrame, source_params: DataFrame, max_repeats: int
) -> DataFrame:
    round_up_sql = "if(closer < cutoff, priority <= cutoff AND priority != closer, priority < cutoff OR priority = closer)"
    copies_sql = f"floor(rate) + if(rate > floor(rate) AND {round_up_sql}, 1, 0)"
    return _with_rates(doc_sizes, source_params, max_repeats).withColumn(
        "copies", expr(copies_sql)
    )
