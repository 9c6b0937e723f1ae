"""Range joins between time intervals and points in time that avoid a per-key cross join.

Time is divided into bins at several widths, each sixteen times the previous one. An interval is
binned at the largest width that does not exceed its length, so it spans at most seventeen bins
regardless of duration and touches at least one edge of each. A point is looked up once per width
used by its key. Rows are shuffled by key, width and bin, which splits a hot key across partitions
by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    col,
    desc,
    desc_nulls_first,
    expr,
    greatest,
    least,
    posexplode,
    shiftright,
    struct,
    when,
)

from tillhouse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_micros,
    epoch_seconds,
)
from tillhouse.operators.joins import copartition, lookup, union_all

# A bin is 2 ** `_bits` microseconds wide, where `_bits` is a multiple of this value.
_BITS_PER_WIDTH = 4

# Bins are scanned in blocks of 2 ** `_BLOCK_BITS` microseconds (about 19 hours).
_BLOCK_BITS = 36


def _with_bounds_and_bin_width(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Add each interval's bounds in epoch microseconds and `_bits`, the log2 of its bin width."""
    bounded = intervals.withColumns(
        {"_start": epoch_micros(col(start)), "_end": epoch_micros(col(end))}
    )
    log2_duration = "length(bin(_end - _start)) - 1"
    bits = f"int(({log2_duration}) div {_BITS_PER_WIDTH} * {_BITS_PER_WIDTH})"
    return bounded.withColumn("_bits", expr(bits))


def _file(sized_intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per bin (`_cell`) that it touches."""
    bins_sql = "explode(sequence(shiftright(_start, _bits), shiftright(_end, _bits)))"
    return sized_intervals.withColumn("_cell", expr(bins_sql))


def _probe(
    points: DataFrame, sized_intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Expand each point into one row per bin that could hold an interval containing its `_at`."""
    widths = sized_intervals.select(*keys, "_bits").distinct()
    return lookup(points, widths, keys).withColumn(
        "_cell", expr("shiftright(_at, _bits)")
    )


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start: str, end: str
) -> DataFrame:
    """Find pairs of overlapping intervals per key, returned as the structs `earlier` and `later`.

    Adjacent intervals do not overlap, and empty or reversed intervals are ignored. Each pair is
    emitted once, in the bin where the later interval starts. The unique `id_col` breaks ties.
    """
    row = struct(*intervals.columns)
    sized_intervals = _with_bounds_and_bin_width(
        intervals.filter(col(start) < col(end)), start, end
    )
    binned = _file(sized_intervals).select(
        *keys, "_bits", "_cell", "_start", "_end", row.alias("earlier")
    )
    starts = sized_intervals.select(
        *keys, col("_start").alias("_at"), row.alias("later")
    )
    return (
        binned.join(_probe(starts, sized_intervals, keys), [*keys, "_bits", "_cell"])
        .filter(f"_start < _at OR (_start = _at AND earlier.{id_col} < later.{id_col})")
        .filter("_at < _end")
        .select(*keys, "earlier", "later")
    )


def join_latest_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left join each point to the latest interval of its key that contains it, bounds inclusive.

    Multiple matches are resolved by latest start, then latest end, then the smallest values in the
    remaining columns. Unmatched points are kept, with nulls.

    Within a bin, an interval touching the right edge contains every point after its start, and one
    touching the left edge contains every point before its end. The best match is therefore a
    running minimum in each direction, and the cost is a sort however many intervals overlap. Bins
    wider than a block are scanned block by block, each seeded with the best candidate carried over
    from the other blocks.
    """
    value_cols = [name for name in intervals.columns if name not in (*keys, start, end)]
    valid = intervals.filter(col(start) <= col(end)).dropna(subset=list(keys))
    deduped = valid.groupBy(*keys, start, end).agg(
        F.min(struct(*value_cols)).alias("_others")
    )
    sized_intervals = _with_bounds_and_bin_width(deduped, start, end)

    sort_key = f"struct(-_start AS by_start, -_end AS by_end, _others, {start}, {end})"
    touches_right_edge = "shiftright(_end + 1, _bits) > _cell"
    interval_events = _file(sized_intervals).selectExpr(
        *keys,
        "_bits",
        "_cell",
        f"if({touches_right_edge}, _start, _end) AS _at",
        f"if({touches_right_edge}, {sort_key}, NULL) AS _forward",
        f"if({touches_right_edge}, NULL, {sort_key}) AS _backward",
    )
    timestamps = points.select(*keys, ts_col).dropna().distinct()
    probes = _probe(
        timestamps.withColumn("_at", epoch_micros(col(ts_col))), sized_intervals, keys
    )

    bin_keys = [*keys, "_bits", "_cell"]
    is_wide = col("_bits") > _BLOCK_BITS
    block = when(is_wide, shiftright("_at", _BLOCK_BITS))
    events = union_all([interval_events, probes]).withColumn("_block", block)

    def min_over_preceding_blocks(candidate_col: str, order: Column) -> Column:
        preceding = (
            Window.partitionBy(*bin_keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min(F.min(candidate_col)).over(preceding).alias(candidate_col)

    def running_min(candidate_col: str, order: Column) -> Column:
        window = Window.partitionBy(*bin_keys, "_block").orderBy(
            order, col(ts_col).isNotNull()
        )
        return F.min(candidate_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    # Carryover rows have a NULL `_at`, so they sort first in both scan directions.
    carryover = (
        events.filter(is_wide)
        .groupBy(*bin_keys, "_block")
        .agg(
            min_over_preceding_blocks("_forward", asc("_block")),
            min_over_preceding_blocks("_backward", desc("_block")),
        )
    )
    best_candidate = least(
        running_min("_forward", asc_nulls_first("_at")),
        running_min("_backward", desc_nulls_first("_at")),
    )
    matches = (
        union_all([events, carryover])
        .withColumn("_best", best_candidate)
        .filter(col(ts_col).isNotNull() & col("_best").isNotNull())
        .groupBy(*keys, ts_col)
        .agg(F.min("_best").alias("_best"))
        .select(*keys, ts_col, "_best._others.*", f"_best.{start}", f"_best.{end}")
    )
    return lookup(points, matches, [*keys, ts_col], "left").select(
        *points.columns, *value_cols, start, end
    )


def covered_seconds_per_hour(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Count the `covered_seconds` that fall in at least one interval, per key and `hour_start`.

    Bounds are truncated to whole seconds and the end is exclusive. Intervals are split by day and
    exploded into hours only in the last step, so no sort or aggregation handles a row per hour.
    Daily slices with the same start are merged first, so no window partition exceeds 86,400 rows.
    """
    midnight = col(start).cast("date").cast("timestamp_ntz")
    origin = epoch_seconds(midnight)
    offsets = intervals.select(
        *keys,
        midnight.alias("_origin"),
        (epoch_seconds(col(start)) - origin).alias("_start"),
        (epoch_seconds(col(end)) - origin).alias("_end"),
    ).filter("_start < _end")
    (offsets,) = copartition(keys, offsets)
    days = offsets.selectExpr(
        "*", f"explode(sequence(0L, _end - 1, {SECONDS_PER_DAY})) AS _day"
    )
    slices = days.groupBy(
        *keys,
        expr("_origin + make_dt_interval(0, 0, 0, _day)").alias("_midnight"),
        expr("greatest(_start - _day, 0)").alias("_from"),
    ).agg(expr(f"max(least(_end - _day, {SECONDS_PER_DAY}))").alias("_to"))

    preceding = (
        Window.partitionBy(*keys, "_midnight")
        .orderBy("_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint = slices.withColumn(
        "_from", greatest("_from", F.max("_to").over(preceding))
    )
    hourly_sums = [
        expr(
            f"sum(greatest(least(_to, {offset + SECONDS_PER_HOUR}) - greatest(_from, {offset}), 0))"
        )
        for offset in range(0, SECONDS_PER_DAY, SECONDS_PER_HOUR)
    ]
    hour_start = expr("_midnight + make_dt_interval(0, _hour)")
    return (
        disjoint.groupBy(*keys, "_midnight")
        .agg(array(*hourly_sums).alias("_hours"))
        .select(
            *keys, "_midnight", posexplode("_hours").alias("_hour", "covered_seconds")
        )
        .filter("covered_seconds > 0")
        .select(*keys, hour_start.alias("hour_start"), "covered_seconds")
    )
