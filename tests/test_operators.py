"""Test the operators against brute-force results on random data that includes edge cases."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, greatest, least, spark_partition_id

from tests.support import sort_rows, values
from tillhouse.operators import bloom, joins, sizing
from tillhouse.operators.baskets import find_frequent_itemsets, count_item_pairs
from tillhouse.operators.components import connected_components
from tillhouse.operators.cumulative import running_total, with_rank
from tillhouse.operators.intervals import (
    covered_seconds_per_hour,
    join_latest_interval,
    find_overlapping_pairs,
)

INTERVAL_SCHEMA = "who string, id string, since timestamp_ntz, until timestamp_ntz"

# Start just before the Unix epoch to cover both negative and positive epoch offsets.
ORIGIN = datetime(1969, 12, 31, 20)


def random_intervals(rng, durations):
    rows = [
        ("a", "open", ORIGIN, None),
        (None, "nobody", ORIGIN, ORIGIN + timedelta(hours=1)),
    ]
    for n in range(300):
        start = ORIGIN + timedelta(
            seconds=rng.randrange(600) * 60 + rng.choice([0, 0, 0.25])
        )
        rows.append(
            (
                rng.choice("abc"),
                f"{n:03}",
                start,
                start + timedelta(0, rng.choice(durations)),
            )
        )
    return rows


@pytest.fixture(params=[1, 2])
def intervals(request):
    durations = [-60, 0, 0.5, 60, 60, 300, 300, 1200, 3600] * 5 + [86_400, 3e10]
    return random_intervals(random.Random(request.param), durations)


def test_find_overlapping_pairs(spark, intervals):
    valid_intervals = [row for row in intervals if all(row) and row[2] < row[3]]
    expected = [
        (a[1], b[1])
        for a, b in combinations(valid_intervals, 2)
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    ]
    pairs_df = find_overlapping_pairs(
        spark.createDataFrame(intervals, INTERVAL_SCHEMA),
        ["who"],
        "id",
        "since",
        "until",
    )
    id_cols = ("earlier.id", "later.id")
    assert values(pairs_df.select(least(*id_cols), greatest(*id_cols))) == sorted(
        expected
    )


def test_latest_cover(spark, intervals):
    offsets = [timedelta(microseconds=n) for n in (-1, 0, 1)]
    points = [
        (row[0], ts + offset)
        for row in intervals
        for ts in row[2:]
        if ts
        for offset in offsets
    ]

    def get_latest_interval_id(key, ts):
        matches = [
            row
            for row in intervals
            if all(row) and row[0] == key and row[2] <= ts <= row[3]
        ]
        return max(matches, key=lambda row: row[2:], default=(None, None))[1]

    result_df = join_latest_interval(
        spark.createDataFrame([*points, ("a", None)], "who string, at timestamp_ntz"),
        spark.createDataFrame(intervals * 2, INTERVAL_SCHEMA),
        ["who"],
        "at",
        "since",
        "until",
    )
    expected = [
        ("a", None, None),
        *[(key, ts, get_latest_interval_id(key, ts)) for key, ts in points],
    ]
    assert values(result_df, "who", "at", "id") == sort_rows(expected)


def test_join_latest_interval_handles_intervals_spanning_blocks(spark):
    rng, day = random.Random(5), timedelta(1)
    starts = [ORIGIN + day * rng.uniform(-400, 400) for _ in range(60)]
    durations = [day * rng.choice([0.2, 15, 40, 365]) for _ in starts]
    test_latest_cover(
        spark, [("a", f"{n:03}", ts, ts + durations[n]) for n, ts in enumerate(starts)]
    )


@pytest.mark.parametrize("hot", [False, True])
def test_covered_seconds_per_hour(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "has_hot_key", lambda keys, **kwargs: hot)
    intervals = random_intervals(
        random.Random(3), [-60, 0, 0.5, 1, 59, 300] * 5 + [3600, 9000]
    )
    covered_seconds = set()
    for entity, _, start, end in intervals:
        second = start.replace(microsecond=0)
        while end and second < end.replace(microsecond=0):
            covered_seconds.add((entity, second))
            second += timedelta(seconds=1)
    expected = Counter(
        (entity, second.replace(minute=0, second=0))
        for entity, second in covered_seconds
    )
    result_df = covered_seconds_per_hour(
        spark.createDataFrame(intervals, INTERVAL_SCHEMA), ["who"], "since", "until"
    )
    assert values(result_df) == sort_rows(
        (*key, count) for key, count in expected.items()
    )


def test_covered_seconds_per_hour_across_multiple_days(spark):
    minute_ranges = [
        (30, 60 * 60 + 15),
        (60 * 27, 60 * 29),
        (60 * 60 + 10, 60 * 60 + 20),
    ]
    intervals = [
        ("a", None, *(ORIGIN + timedelta(minutes=n) for n in bounds))
        for bounds in minute_ranges
    ]
    result_df = covered_seconds_per_hour(
        spark.createDataFrame(intervals, INTERVAL_SCHEMA), ["who"], "since", "until"
    )
    assert values(result_df) == [
        ("a", ORIGIN + timedelta(hours=n), seconds)
        for n, seconds in enumerate([1800, *[3600] * 59, 1200])
    ]


@pytest.mark.parametrize(("words", "most_others"), [(1, 19_000), (256, 400)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", words)
    df = spark.range(20_000).selectExpr("id", "xxhash64(id div 2) AS hashed")
    actual = values(
        bloom.apply_bloom_filter(df, df.filter("id < 1000"), "hashed"), "id"
    )
    assert actual[:1000] == [(n,) for n in range(1000)]
    assert len(actual) - 1000 <= most_others


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 400) for n in range(300, 500)),
        *((rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a int, b int")
    )
    assert values(result_df) == sorted(
        (n, min(component))
        for n, component in components.items()
        if n != min(component)
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    sizes = [40, 40, 30, 25, *(rng.randint(1, 5) for _ in range(150))]
    return [sorted(rng.sample(range(60 if size > 5 else 12), size)) for size in sizes]


def make_basket_items(spark, baskets):
    rows = [(n, item) for n, items in enumerate(baskets) for item in items]
    return spark.createDataFrame(rows, "basket int, item int")


@pytest.mark.parametrize(
    ("threshold", "tile_size", "giants"),
    [
        (1, 4, 3),
        (3, 3, 2),
        (3, 3, 64),
        (3, 8, 64),
        (3, 64, 64),
    ],
)
def test_count_item_pairs(spark, baskets, threshold, tile_size, giants):
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= threshold
    ]
    result_df = count_item_pairs(
        make_basket_items(spark, baskets), threshold, tile_size, giants
    )
    assert values(result_df) == sorted(expected)


def test_count_item_pairs_avoids_pair_explosion_on_large_baskets(spark):
    # Each item appears in two of ten large baskets and in one two-item basket with an adjacent ID.
    items_df = spark.range(200_000).selectExpr("id AS item", "id div 2 AS twins")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1 - twins % 5, -6 - twins % 5, twins)) AS basket", "item"
    )
    result_df = (
        count_item_pairs(basket_items_df, 3)
        .groupBy("shared", expr("item_b - item_a"))
        .count()
    )
    assert values(result_df) == [(3, 1, 100_000)]


def test_find_frequent_itemsets(spark, baskets):
    small_baskets = [items for items in baskets if len(items) <= 5]
    candidates = {
        s
        for items in small_baskets
        for size in range(2, 6)
        for s in combinations(items, size)
    }
    support_counts = [
        (list(s), sum(set(s) <= set(items) for items in baskets)) for s in candidates
    ]
    expected = sorted(row for row in support_counts if row[1] >= 5)
    assert max(len(items) for items, _ in expected) > 2
    assert (
        values(find_frequent_itemsets(make_basket_items(spark, baskets), 5)) == expected
    )


def test_running_total_accumulates_across_blocks(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice("ab"), rng.randrange(-9, 40), rng.choice([None, 1, 5]))
        for _ in range(80)
    ]
    expected = [
        (key, step, value, sum(v or 0 for k, s, v in rows if k == key and s <= step))
        for key, step, value in rows
    ]
    series_df = spark.createDataFrame(rows, "key string, step int, value long")
    assert values(
        running_total(series_df, ["key"], "step", "value", "so_far", 4)
    ) == sort_rows(expected)


def test_equal_scores_share_a_rank(spark):
    rng = random.Random(8)
    rows = [
        (rng.choice("ab"), rng.choice([0, 0, rng.randrange(-9, 9) * 5_000]))
        for _ in range(80)
    ]
    expected = [
        (key, score, 1 + sum(k == key and s > score for k, s in rows))
        for key, score in rows
    ]
    scores_df = spark.createDataFrame(rows, "key string, score long")
    assert values(with_rank(scores_df, ["key"], col("score"), "rank")) == sorted(
        expected
    )


@pytest.mark.parametrize("hot", [False, True])
def test_left_join_distinct_with_and_without_skew_handling(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "has_hot_key", lambda keys, **kwargs: hot)
    rng = random.Random(7)
    left_rows, right_rows = (
        [(rng.choice([None, "", *keys]), rng.choice([None, 1, 2])) for _ in range(40)]
        for keys in ("abcd", "cdef")
    )
    expected = {
        (key, left_value, right_value)
        for key, left_value in left_rows
        for right_value in [v for k, v in right_rows if k == key and k is not None]
        or [None]
    }
    joined_df = joins.left_join_distinct(
        spark.createDataFrame(left_rows, "key string, mine int"),
        spark.createDataFrame(right_rows, "key string, theirs int"),
        "key",
    )
    assert values(joined_df, "key", "mine", "theirs") == sort_rows(expected)


@pytest.mark.parametrize(
    ("rows", "key", "hot", "hot_if_nulls_are_spread"),
    [
        (0, "id", False, False),
        (1_000_000, "id", False, False),
        (1_000_000, "if(id % 3 = 0, 0, id)", True, True),
        (1_000_000, "if(id % 3 = 0, NULL, id)", True, True),
        (60_000, "if(id % 3 = 0, 0, id)", True, True),
        (20_000_000, "if(id % 100 = 0, 0, id)", True, True),
        (20_000_000, "if(id % 100 = 0, NULL, id)", True, False),
    ],
)
def test_hot_keys_are_detected_by_row_count_or_fraction(
    spark, rows, key, hot, hot_if_nulls_are_spread
):
    keys_df = spark.range(rows).selectExpr(f"{key} AS key")
    assert joins.has_hot_key(keys_df) is hot
    assert joins.has_hot_key(keys_df, nulls_are_spread=True) is hot_if_nulls_are_spread


@pytest.mark.parametrize("split_by", [(), ("id",)])
def test_repartition_by_length_bounds_partition_size(spark, monkeypatch, split_by):
    target_bytes, rng = 100_000, random.Random(1)
    monkeypatch.setattr(sizing, "BYTES_PER_PART", target_bytes)
    input_rows = [
        (n, rng.choice([None, *range(60)]), "é" * rng.randrange(1000))
        for n in range(1000)
    ]
    input_rows += [(n, 99, rng.choice([None, "x" * 1000])) for n in range(1000, 2500)]
    input_rows += input_rows[:10]
    df = spark.createDataFrame(input_rows, "id int, key int, text string")

    repartitioned_df = sizing.repartition_by_length(df, "key", "text", split_by)
    result_rows = repartitioned_df.withColumn("part", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in result_rows) == Counter(input_rows)

    partitions_per_key = Counter(
        key for key, _ in {(row.key, row.part) for row in result_rows}
    )
    assert {key for key, n in partitions_per_key.items() if n > 1} == (
        {99} if split_by else set()
    )
    partition_bytes = Counter()
    for row in result_rows:
        if split_by or row.key != 99:
            partition_bytes[row.part] += len((row.text or "").encode())
    assert max(partition_bytes.values()) < 2 * target_bytes
    assert sizing.repartition_by_length(df.limit(0), "key", "text", split_by).isEmpty()
