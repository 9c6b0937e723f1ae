"""Test the query plan properties that matter at scale: scans, shuffles and skew handling."""

from __future__ import annotations

import re
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    check,
    make_time_entry,
    make_dataframe,
    make_pages,
    make_response,
    values,
    write_input_tables,
)
from tillhouse.audits.queries import resent_column_changes
from tillhouse.feeds import ORDER_FEED, TIME_ENTRIES, TIME_ENTRY_FEED
from tillhouse.marts.views import open_marts
from tillhouse.operators.flatten import extract_table_rows
from tillhouse.operators.joins import left_join_distinct, lookup
from tillhouse.reports import queries as reports
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.responses import scan, typed_reader

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# AQE thresholds for splitting skewed partitions, scaled down to the test data.
SMALL_PARTITIONS = {
    **NO_BROADCASTS,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def get_operator_metrics(df, operator, metric):
    """Return `metric` for each `operator` node in the executed plan. Collect `df` first."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes += [children.apply(n) for n in range(children.size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == operator
    ]


def test_tickets_use_predicate_pushdown_and_shuffle_each_side_once(
    spark, data_dir, plan
):
    with settings(spark, NO_BROADCASTS):
        plan_text = plan(open_marts(spark, data_dir).tickets())
    assert parse_operators(plan_text).count("Exchange") == 2
    assert re.search(r"PushedFilters: .*IsNull\(void_date\)", plan_text)
    assert "tab_name" not in plan_text and "display_number" not in plan_text


def test_gap_filling_uses_one_scan_and_no_joins(spark, data_dir, plan):
    operators = parse_operators(plan(open_marts(spark, data_dir).labor_series()))
    assert operators.count("Scan") == 1
    assert not [name for name in operators if "Join" in name]


def test_bodies_are_parsed_once_without_shuffle_and_udf_gets_only_unparsed_bodies(
    spark, data_dir, plan
):
    responses_df = spark.read.parquet(f"{data_dir}/order_pages.parquet")
    plan_text = plan(typed_reader(ORDER_FEED).documents(responses_df))
    before_udf, after_udf = re.split(
        r"^\(\d+\) ArrowEvalPython", plan_text, flags=re.MULTILINE
    )
    assert before_udf.count("parseJson") == after_udf.count("parseJson") == 1
    assert "read_again(unread#" in after_udf and "body#" not in after_udf
    assert set(parse_operators(plan_text)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "ArrowEvalPython",
    }


def test_scan_skips_python_fallback_for_valid_or_clearly_invalid_bodies(
    spark, monkeypatch
):
    monkeypatch.delattr("tillhouse.sources.responses._elements_by_python")
    # Synthetic bodies: valid, truncated, an HTML error page, an error object and null.
    bodies = [
        '[{"guid": "a"}]',
        '[{"guid": "b"',
        "<html></html>",
        '{"error": []}',
        None,
    ]
    responses_df = make_dataframe(
        spark,
        "time_entry_responses",
        [make_response(n, b) for n, b in enumerate(bodies)],
    )
    result = scan(responses_df, typed_reader(TIME_ENTRY_FEED))
    assert (result.documents.count(), result.failed_batches.count()) == (1, 4)


def test_typed_rows_are_shuffled_only_by_date_regardless_of_batch_count(spark, plan):
    responses = [make_response(n, [{"guid": str(n)}]) for n in range(3000)] + [
        make_response(7, [], attempt=2)
    ]
    responses_df = make_dataframe(spark, "time_entry_responses", responses)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200"}):
        entries_df = extract_table_rows(
            scan(responses_df, typed_reader(TIME_ENTRY_FEED)).documents, TIME_ENTRIES
        )
        assert (
            parse_operators(plan(entries_df.hint("rebalance", "extract_date"))).count(
                "Exchange"
            )
            == 1
        )
        assert entries_df.count() == 2999


def test_scan_skips_join_when_there_are_no_documents_to_discard(spark, plan):
    pages = make_pages(
        1, [{"guid": "a"}, {"guid": "a"}, {"guid": None}], []
    ) + make_pages(2, None)
    pages += make_pages(3, []) + [make_response(3, [{"guid": "unnumbered"}], page=0)]
    result = scan(make_dataframe(spark, "order_pages", pages), typed_reader(ORDER_FEED))
    assert values(result.documents, "guid") == [(None,), ("a",), ("a",)]
    assert values(result.failed_batches, "batch_id") == [(2,)]
    assert parse_operators(plan(result.documents)).count("Scan") == 1


def test_date_filter_prunes_landing_partitions(spark, tmp_path, plan):
    landing = LandingZone(spark, tmp_path)
    landing.add(make_dataframe(spark, "order_pages", make_pages(1, [])), ORDER_FEED)
    filtered_df = landing.responses(ORDER_FEED).filter(
        col("extract_date") == date(2025, 11, 3)
    )
    assert re.search(r"PartitionFilters: .*2025-11-03", plan(filtered_df))


@pytest.mark.parametrize(
    "report",
    [
        reports.sales_trends,
        reports.hourly_staffing,
        reports.order_shift_match,
        reports.item_pair_affinity,
    ],
)
def test_reports_avoid_cartesian_products_and_forced_broadcasts(
    spark, data_dir, plan, report
):
    with settings(spark, NO_BROADCASTS):
        plan_text = plan(report(spark, data_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan_text
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda parents_df, children_df: lookup(
            children_df, parents_df.groupBy("key").count(), ["key"]
        ),
        lambda parents_df, children_df: left_join_distinct(
            parents_df, children_df, "key"
        ),
    ],
    ids=["lookup", "left_join_distinct"],
)
def test_skewed_join_key_is_split_across_tasks(spark, join):
    row_count = 900_000
    parents_df = spark.range(2 * row_count).selectExpr("id div 2 AS key")
    children_df = spark.range(0, row_count, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    with settings(spark, SMALL_PARTITIONS):
        partition_stats_df = (
            join(parents_df, children_df)
            .groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("x"))
        )
        assert (
            max(count for _, count, _ in partition_stats_df.collect()) < row_count / 10
        )


def test_hourly_staffing_avoids_grouping_by_employee_and_hour(spark, tmp_path):
    staff_count = 500
    entries = [
        make_time_entry(str(n), employee_id=str(n), out_date="2024-09-03 04:00")
        for n in range(staff_count)
    ]
    staffing_df = reports.hourly_staffing(
        spark, write_input_tables(tmp_path, time_entries=entries)
    )
    actual = [(row.staff_count, row.staff_seconds) for row in staffing_df.collect()]
    assert actual == [(staff_count, staff_count * 3600)] * 12
    assert (
        max(get_operator_metrics(staffing_df, "HashAggregate", "numOutputRows"))
        <= staff_count
    )


def test_resent_column_changes_avoids_shuffling_full_rows_for_unique_keys(
    spark, tmp_path
):
    record_count, row_width = 3000, 2000
    checks = [check(str(n), "o", tab_name="x" * row_width) for n in range(record_count)]
    checks += [record | {"total_amount": 11} for record in checks[:30]]
    with settings(spark, NO_BROADCASTS):
        changes_df = resent_column_changes(
            spark, write_input_tables(tmp_path, order_checks=checks)
        )
        assert changes_df.collect() == [("order_checks", "total_amount", 30)]
    assert (
        0
        < sum(get_operator_metrics(changes_df, "Exchange", "dataSize"))
        < record_count * row_width / 10
    )
