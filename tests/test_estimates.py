"""Approximate aggregates stay within their stated error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import run_duckdb_query, collect_dicts, values
from tillhouse.reports import menu, queries


@pytest.fixture(params=["sf0.001", "sf0.1", "random"])
def folder(request, data_root, random_dir):
    return random_dir if request.param == "random" else str(data_root / request.param)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = run_duckdb_query(
        folder,
        "tickets_by_daypart",
        """SELECT business_id, daypart, list(total_amount ORDER BY total_amount)
        FROM result WHERE total_amount IS NOT NULL GROUP BY ALL""",
    )
    estimates = values(queries.approx_ticket_percentiles(spark, folder))
    for row, (*group_key, amounts) in zip(estimates, values(exact), strict=True):
        assert row[:3] == (*group_key, len(amounts))
        tolerance = 0.005 * len(amounts) + 1
        for quantile, amount in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_duckdb_query(
        folder,
        "valid_orders",
        """SELECT business_id, date_trunc('month', opened_date)::DATE AS month, count(*),
            count(DISTINCT ticket_id), count(DISTINCT employee_server_id)
        FROM result WHERE opened_date IS NOT NULL GROUP BY CUBE (business_id, month)""",
    )
    estimates = values(queries.approx_distinct_orders(spark, folder))
    for row, exact_row in zip(estimates, values(exact), strict=True):
        assert row[:3] == exact_row[:3]
        assert row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=3)


def assert_heavy_hitters(result, counts):
    total_lines = counts.total()
    estimates = {row["item_id"]: row for row in collect_dicts(result)}
    assert {
        item for item, n in counts.items() if n >= 0.01 * total_lines
    } <= estimates.keys()
    for item, row in estimates.items():
        assert counts[item] >= 0.009 * total_lines
        assert abs(row["estimated_lines"] - counts[item]) <= 0.001 * total_lines
        assert row["total_lines"] == total_lines


def test_best_sellers_are_within_error_bounds(spark, folder):
    lines = values(
        pq.read_table(f"{folder}/order_check_selections.parquet"), "item_id", "voided"
    )
    counts = Counter(item for item, voided in lines if item is not None and not voided)
    assert_heavy_hitters(queries.approx_best_sellers(spark, folder), counts)


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    total_lines, threshold = 1_000_000, 10_000
    item_expr = (
        "CASE id % 100 WHEN 0 THEN '' WHEN 1 THEN 'just enough' ELSE string(id) END"
    )
    selections = spark.range(total_lines).selectExpr(
        f"{item_expr} AS item_id", "false AS voided"
    )
    counts = Counter({"": threshold, "just enough": threshold})
    counts.update(str(n) for n in range(total_lines) if n % 100 > 1)
    assert_heavy_hitters(menu.heavy_hitters(selections), counts)
