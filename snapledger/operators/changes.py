"""Derive change events from full snapshots, and validity intervals from change events.

`change_events` reduces the snapshots in one shuffle to the few points at which a key appears or disappears, and all
downstream steps work on those events. An event has these columns in addition to its keys:

    position   the first snapshot that shows the change; one past the last snapshot for keys that are still present
    previous   the last snapshot before the change; -1 if there is none
    delta      the number of keys that appeared minus the number that disappeared

Every window here is partitioned by keys that have at most one event per snapshot, so the size of a window partition is
bounded by the number of snapshots.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.columns import sql_column_list
from snapledger.operators.groups import keep_varying_values, with_group_aggregates
from snapledger.operators.presence import explode_bitmap, build_presence_bitmaps
from snapledger.operators.snapshots import Calendar
from snapledger.session import materialize


def change_events(
    df: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    varying_for: str | None = None,
) -> DataFrame:
    """Emit an event whenever a combination of `keys` appears in or disappears from the snapshots in `df`.

    `varying_for` optionally names the non-null entity key among `keys`. Events then carry only the values that vary
    within their entity, with null for the others, and an entity with no varying values produces no events.
    """
    bitmaps = build_presence_bitmaps(df, calendar, keys)
    if varying_for:
        value_cols = [key for key in keys if key != varying_for]
        # Both DataFrames are read twice, so materialize them to avoid fetching their upstream shuffles twice.
        bitmaps = materialize(
            keep_varying_values(materialize(bitmaps), [varying_for], value_cols)
        )
    return explode_bitmap(bitmaps, "held ^ shiftleft(held, 1)").selectExpr(
        "* EXCEPT (word, held, bit)",
        "position - 1 AS previous",
        "if(getbit(held, bit) = 1, 1L, -1L) AS delta",
    )


def net_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate events to coarser `keys`. Events that cancel out are kept as one row with a delta of 0."""
    return events.groupBy(*keys, "position", "previous").agg(
        expr("sum(delta) AS delta")
    )


def with_running_total(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `level`, the sum of the key's deltas up to and including this event."""
    return events.selectExpr(
        "*", f"sum(delta) OVER ({_window_spec_sql(keys)}) AS level"
    )


def align_to_entity_timeline(events: DataFrame, entity_key: str) -> DataFrame:
    """Align events to each entity's own timeline, skipping snapshots in which the entity is absent.

    When an entity disappears, its removal events move to the snapshot where it reappears, so they cancel out for keys
    that reappear with it.
    """
    window = _window_spec_sql([entity_key])
    position_mapping = with_running_total(
        net_events(events, [entity_key]), [entity_key]
    ).selectExpr(
        entity_key,
        "position",
        f"if(level > 0, position, lead(position, 1, {2**31 - 1}) OVER ({window})) AS _position",
        f"if(level > delta, previous, lag(previous, 1, -1) OVER ({window})) AS _previous",
    )
    return events.join(position_mapping, [entity_key, "position"]).selectExpr(
        "* EXCEPT (position, previous, _position, _previous)",
        "_position AS position",
        "_previous AS previous",
    )


def events_to_intervals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and maximal interval of presence. `events` must already be netted by `keys`.

    `first_held` and `last_held` are the interval's inclusive bounds, `before` and `after` are the positions just
    outside it, and `spell_no` numbers each key's intervals from 1.
    """
    window = _window_spec_sql(keys)
    return (
        with_running_total(events, keys)
        .filter("(level > 0) != (level > delta)")
        .selectExpr(
            *keys,
            "level",
            "previous AS before",
            "position AS first_held",
            f"lead(previous) OVER ({window}) AS last_held",
            f"lead(position) OVER ({window}) AS after",
            f"int((row_number() OVER ({window}) + 1) div 2) AS spell_no",
        )
        .filter("level > 0")
        .drop("level")
    )


def members_at_changes(
    member_intervals: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    member_col: str,
) -> DataFrame:
    """Return a key's members before and after each change to its set of members.

    The output has `keys`, `member_col`, the change's `previous` and `position`, and the flags `was_held` and `is_held`
    for membership before and after the change.
    """
    changes = expr(f"""
        array_union(
            collect_set(struct(before AS previous, first_held AS position)) FILTER (WHERE before >= 0),
            collect_set(struct(last_held AS previous, after AS position)) FILTER (WHERE after < {len(calendar)})
        ) AS _changes""")
    return (
        with_group_aggregates(member_intervals, keys, [member_col], changes)
        .selectExpr(*keys, member_col, "first_held", "last_held", "inline(_changes)")
        .selectExpr(
            "* EXCEPT (first_held, last_held)",
            "previous BETWEEN first_held AND last_held AS was_held",
            "position BETWEEN first_held AND last_held AS is_held",
        )
        .filter("was_held OR is_held")
    )


def _window_spec_sql(keys: Sequence[str]) -> str:
    return f"PARTITION BY {sql_column_list(keys)} ORDER BY position"
