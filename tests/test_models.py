"""Tests for model quality on held-out data and for target leakage."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_tables_equal,
    check,
    run_duckdb_query,
    make_time_entry,
    make_dataframe,
    order,
    values,
    write_input_tables,
)
from tillhouse.marts import sales
from tillhouse.marts.views import open_marts
from tillhouse.models import forecast, queries, segments, staffing, void_risk
from tillhouse.reports.labor import sales_and_labor_days
from tillhouse.rules import DEFAULT_RULES, RUN_DATE, DayRange

LAST_TRAINING_DAY = date(2025, 10, 4)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1", "random"])
def folder(request, data_root, random_dir):
    return random_dir if request.param == "random" else str(data_root / request.param)


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, folder):
    result = queries.daily_sales_forecast(spark, folder)
    baseline = run_duckdb_query(
        folder,
        "location_days",
        """SELECT business_id, d.business_date, d.sales_amount AS actual_amount,
            avg(past.sales_amount) AS baseline_amount
        FROM result d JOIN result past USING (business_id)
        WHERE d.business_date BETWEEN '2025-10-05' AND '2025-11-01'
            AND past.business_date BETWEEN '2025-08-10' AND '2025-10-04'
            AND dayofweek(past.business_date) = dayofweek(d.business_date)
        GROUP BY ALL""",
    )
    assert_tables_equal(result.drop("forecast_amount"), baseline)
    assert all(0 <= amount < np.inf for (amount,) in values(result, "forecast_amount"))
    errors = forecast.forecast_errors(result).first()
    assert errors.model_rmse <= 1.1 * errors.baseline_rmse + 0.01


def test_forecast_learns_closed_days_and_ignores_outliers_and_refunds(spark, tmp_path):
    holidays = [
        date(2024, 12, 25),
        date(2025, 1, 1),
        date(2025, 7, 4),
        date(2025, 10, 15),
    ]
    days = DEFAULT_RULES.summary_days(RUN_DATE).dates()
    open_days = [day for day in days if day.weekday() != 0 and day not in holidays]
    refund = order("refund", "2025-10-01 19:00", restaurant_external_id="refunds only")
    outlier_checks = [
        check("r", "refund", -50),
        check("freak", "2025-03-04", 9_000_000),
    ]
    folder = write_input_tables(
        tmp_path,
        us_holidays=[{"holiday_date": day} for day in (*holidays, holidays[0], None)],
        pos_orders=[
            refund,
            order(None, None),
            *(order(str(d), f"{d} 19:00") for d in open_days),
        ],
        order_checks=[
            *outlier_checks,
            *(check(str(d), str(d), 100) for d in open_days),
        ],
    )
    result = queries.daily_sales_forecast(spark, folder)
    for location, day, amount in values(
        result, "business_id", "business_date", "forecast_amount"
    ):
        assert amount == pytest.approx(
            100 * (location == "north" and day in open_days), abs=1e-6
        )


def test_forecast_has_no_target_leakage(spark, data_dir):
    marts = open_marts(spark, data_dir)
    series = marts.sales_series()
    holidays = marts.tables["us_holidays"]
    train_amount = when(
        col("business_date") <= LAST_TRAINING_DAY, col("total_ticket_amount")
    )
    original, perturbed = (
        forecast.forecast_sales(df, holidays, LAST_TRAINING_DAY).drop("actual_amount")
        for df in (
            series,
            series.withColumn("total_ticket_amount", train_amount.otherwise(99_999)),
        )
    )
    assert_tables_equal(perturbed, original)


def test_labor_fit_matches_least_squares_regression(spark, folder):
    regression = run_duckdb_query(
        folder,
        "sales_and_labor_days",
        """SELECT business_id, regr_intercept(hours_worked, tickets) AS base_hours,
            regr_slope(hours_worked, tickets) AS hours_per_ticket
        FROM result WHERE hours_worked > 0 GROUP BY 1 HAVING min(tickets) < max(tickets)""",
    )
    fit = queries.labor_demand_fit(spark, folder).where("hours_per_ticket IS NOT NULL")
    assert_tables_equal(fit.select(regression.column_names), regression)


def test_staffing_plan_beats_global_mean_on_held_out_days(spark, data_root):
    marts = open_marts(spark, str(data_root / "sf0.1"))
    sales_df = marts.sales_series()
    labor_df = marts.labor_series()
    plan = staffing.plan_hours(
        sales_df, labor_df, marts.tables["us_holidays"], LAST_TRAINING_DAY
    )
    days = (
        sales_and_labor_days(sales_df, labor_df)
        .where("total_hours > 0")
        .toArrow()
        .to_pandas()
    )
    days["hours"] = days.total_hours.astype(float)
    held_out = days.merge(plan.toArrow().to_pandas()).dropna(subset="planned_hours")
    baseline = days.hours[days.business_date <= LAST_TRAINING_DAY].mean()
    assert len(held_out) > 100
    model_mse, baseline_mse = (
        ((held_out.hours - x) ** 2).mean() for x in (held_out.planned_hours, baseline)
    )
    assert model_mse < baseline_mse


def test_staffing_plan_extends_past_summary_end_date(spark, tmp_path):
    # Labor is 2 base hours plus 1 per ticket, with 3 tickets on Saturdays and 1 on other days.
    ticket_counts = {
        day: 3 if day.weekday() == 5 else 1
        for day in DEFAULT_RULES.summary_days(RUN_DATE).dates()
    }
    folder = write_input_tables(
        tmp_path,
        pos_orders=[
            order(f"{d} {n}", f"{d} 19:00")
            for d in ticket_counts
            for n in range(ticket_counts[d])
        ],
        time_entries=[
            make_time_entry(str(d), business_date=d, regular_hours=2 + n)
            for d, n in ticket_counts.items()
        ],
    )
    plan = values(queries.staffing_plan(spark, folder))
    assert [row[1] for row in plan] == DayRange(
        date(2025, 11, 2), date(2025, 11, 29)
    ).dates()
    for _, day, expected_tickets, hours in plan:
        assert (expected_tickets, hours) == pytest.approx(
            (3, 5) if day.weekday() == 5 else (1, 3)
        )


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_void_risk_auc_is_no_worse_than_channel_rate_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    features = void_risk.build_order_features(
        spark.read.parquet(f"{folder}/pos_orders.parquet")
    )
    orders = (
        features.toArrow().to_pandas().fillna({"source": "none"}).set_index("order_id")
    )
    is_training = orders.opened_date < datetime(2025, 8, 1)
    training = orders[is_training]
    held_out = orders[~is_training]
    channel_rates = held_out.source.map(training.groupby("source").is_void.mean())

    result = queries.order_void_risk(spark, folder)
    scored = result.toArrow().to_pandas()
    assert sorted(scored.order_id) == sorted(held_out.index)
    assert scored.risk.between(0, 1).all()
    auc = roc_area(scored.risk, scored.is_void)
    assert (
        auc
        >= roc_area(channel_rates.fillna(training.is_void.mean()), held_out.is_void)
        - 0.02
    )
    assert void_risk.area_under_roc(result) == pytest.approx(auc, abs=1e-4)


def test_void_risk_is_valid_probability_on_random_data(spark, random_dir):
    risks = [
        risk for (risk,) in values(queries.order_void_risk(spark, random_dir), "risk")
    ]
    assert risks and all(0 <= risk <= 1 for risk in risks)


def test_void_risk_learns_server_effect_and_scores_unseen_categories(spark):
    def build_features(rows):
        return void_risk.build_order_features(make_dataframe(spark, "pos_orders", rows))

    training_orders = [
        order(
            str(n),
            server_id=f"s{n % 10}",
            void_date="2024-09-03" if n % 20 == 0 else None,
        )
        for n in range(2_000)
    ]
    model = void_risk.fit_void_risk(build_features(training_orders))
    new_orders = [
        order("a", server_id="s1"),
        order("b", server_id="new", source="new"),
        order("c", server_id="s0"),
    ]
    low_risk, unseen, high_risk = values(
        model.score(build_features(new_orders).drop("is_void")), "order_id", "risk"
    )
    assert low_risk[1] < unseen[1] < high_risk[1]
    assert high_risk[1] == pytest.approx(0.5, abs=0.05)


def test_segments_are_compact_and_consistent(spark, folder):
    result = queries.ticket_segments(spark, folder)
    visits = run_duckdb_query(
        folder,
        "tickets",
        """SELECT ticket_id, sum(total_amount) AS spend,
            floor(epoch(max(paid_date) - min(opened_date)))::BIGINT AS stay_seconds,
            max(number_of_guests) AS guests
        FROM result WHERE ticket_id IS NOT NULL
        GROUP BY ticket_id HAVING spend > 0 AND stay_seconds > 0 AND guests > 0""",
    )
    assert_tables_equal(result.drop("segment"), visits)

    rows = np.array(values(result, *segments.MEASURES, "segment"), dtype=float)
    log_features = np.log(rows[:, :3])
    labels = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "amounts", [[5], [5, 6, 7], [1, 1_000_000, 1_000_000.01, 9, 9.01]]
)
def test_low_cardinality_input_yields_one_segment_per_distinct_visit(spark, amounts):
    spends = amounts + [amounts[0]] * 200
    orders = [
        order(str(n), paid_date="2024-09-02 20:00", number_of_guests=2)
        for n in range(len(spends))
    ]
    checks = [check(str(n), str(n), spend) for n, spend in enumerate(spends)]
    tickets = sales.tickets(
        make_dataframe(spark, "pos_orders", orders),
        make_dataframe(spark, "order_checks", checks),
    )
    assignments = values(
        segments.segment_visits(tickets).select("spend", "segment").distinct()
    )
    assert [segment for _, segment in assignments] == list(range(len(amounts)))


def test_unconverged_kmeans_centers_are_refined(spark):
    points = spark.range(1000).selectExpr("array(double(id), 0D, 0D) AS point")
    (low, *_), (high, *_) = segments.refine_centers(
        points, [[0.0, 0.0, 0.0], [1.0, 0.0, 0.0]], 2
    )
    assert 400 <= (low + high) / 2 <= 500
