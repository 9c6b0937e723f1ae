"""Skew-resistant join helpers.

Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides of
the join come directly from a shuffle, and never on the right side of a left join. These helpers
produce plans that AQE can split. None adds a broadcast hint; Spark decides from runtime statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, when, xxhash64

# A key is considered hot at approximately this row count or this fraction of all rows.
HOT_KEY_ROWS = 100_000
HOT_KEY_SHARE = 0.05

# Hot keys are detected by sampling, and must reach a minimum row count in the sample.
_SAMPLE_FRACTION = 0.001
_MIN_SAMPLED_ROWS = 5


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def fits_broadcast(keys_df: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` rows of these numeric columns fit the broadcast threshold.

    Spark estimates a filtered table at its unfiltered size, so a small result may need a hint.
    """
    limit = (
        keys_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return row_count * 8 * (len(keys_df.columns) + 1) <= limit


def lookup(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with a DataFrame that was just aggregated on the same `keys`.

    A plain join would reuse the aggregate's partitioning, which prevents AQE from splitting a hot
    key. Wrapping the keys in a no-op expression forces a separate shuffle of the aggregated side.
    """
    lookup_df = aggregated_df.withColumns({key: greatest(key, key) for key in keys})
    return df.join(lookup_df, list(keys), how)


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_cols = keys_df.columns
    distinct_keys = keys_df.distinct().toDF(*[f"_key_{name}" for name in key_cols])
    return df.join(
        distinct_keys, expr(" AND ".join(f"{c} <=> _key_{c}" for c in key_cols)), how
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join `df` with `keys_df` on all columns of `keys_df`, using null-safe equality."""
    return _join_on_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left anti join `df` with `keys_df`, returning the rows that `semi_join` excludes."""
    return _join_on_keys(df, keys_df, "left_anti")


class _PlanCacheKey:
    """Cache key that treats DataFrames with the same plan over the same files as equal."""

    def __init__(self, df: DataFrame):
        self.rows = df

    def __hash__(self) -> int:
        return self.rows.semanticHash()

    def __eq__(self, other: _PlanCacheKey) -> bool:
        return self.rows.sameSemantics(other.rows)


def has_hot_key(keys_df: DataFrame, nulls_are_spread: bool = False) -> bool:
    """Estimate whether any key in `keys_df` reaches the hot key row count or share threshold.

    Set `nulls_are_spread` if the caller salts null keys; only the share threshold then applies to
    them. The result only affects plan selection, so it is cached to avoid resampling the same keys.
    """
    return _has_hot_key(_PlanCacheKey(keys_df), nulls_are_spread)


@lru_cache(maxsize=32)
def _has_hot_key(same: _PlanCacheKey, nulls_are_spread: bool) -> bool:
    keys_df = same.rows
    is_null = " AND ".join(f"{name} IS NULL" for name in keys_df.columns)
    counts = keys_df.sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys_df.columns).count()
    hot_by_count = f"""max(count) FILTER (WHERE NOT ({nulls_are_spread} AND {is_null}))
        >= {HOT_KEY_ROWS * _SAMPLE_FRACTION}"""
    hot_by_share = (
        f"max(count) >= greatest(sum(count) * {HOT_KEY_SHARE}, {_MIN_SAMPLED_ROWS})"
    )
    return bool(counts.selectExpr(f"{hot_by_count} OR {hot_by_share}").first()[0])


def copartition(keys: Sequence[str], *dfs: DataFrame) -> Sequence[DataFrame]:
    """Repartition the DataFrames by `keys` so that later groupings within a key need no shuffle.

    If a key is hot, they are returned unchanged, and each later step partially aggregates before
    its own shuffle. Skew detection reads the keys, so use this on inputs that are cheap to scan.
    """
    if has_hot_key(union_all(df.select(*keys) for df in dfs)):
        return dfs
    return [df.repartition(*keys) for df in dfs]


def left_join_distinct(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Deduplicate `parents` and `children`, then left join them on `key`.

    Deduplicating first keeps duplicates from fanning out in the join. A skew check chooses between
    two equivalent plans; the one for hot keys shuffles about twice as much data.
    """
    joinable = children.filter(col(key).isNotNull())
    if has_hot_key(
        parents.select(key).union(joinable.select(key)), nulls_are_spread=True
    ):
        return _split_left_join(parents.distinct(), joinable.distinct(), key)

    # Parents with a null key never match, so salt them with a hash of the whole row.
    salt = when(col(key).isNull(), xxhash64(*parents.columns)).otherwise(xxhash64(key))
    join_keys = ["_slot", key]
    left = parents.withColumn("_slot", salt).repartition(*join_keys).distinct()
    right = (
        joinable.withColumn("_slot", xxhash64(key)).repartition(*join_keys).distinct()
    )
    return left.join(right, join_keys, "left").drop("_slot")


def _split_left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Run a left join as an inner join plus an anti join, so AQE can split skew on either side.

    Both joins use null-safe equality against the children's non-null keys. This gives them the
    same plan for `parents`, so Spark reuses one shuffle for both.
    """
    matched = parents.join(
        children.withColumnRenamed(key, "_parent"), col(key).eqNullSafe(col("_parent"))
    )
    return union_all(
        [matched.drop("_parent"), anti_join(parents, children.select(key))]
    )
