"""Run each model on the most recent data. Evaluation metrics are logged and saved to a table."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from tillhouse.marts.views import Marts, Source, open_marts
from tillhouse.models import forecast, segments, staffing, void_risk
from tillhouse.sinks.scratch import materialize

log = logging.getLogger(__name__)

# The run date and the day before it may be only partially loaded, so models exclude them.
SETTLING_PERIOD = timedelta(days=2)


def _report_metrics(marts: Marts, name: str, metrics: DataFrame) -> None:
    """Save and log a model's metrics, which must be small enough to collect."""
    for row in marts.audit(name, metrics).collect():
        log.info("%s: %s", name, row.asDict())


def daily_sales_forecast(
    spark: SparkSession, source: Source, horizon_days: int = 28
) -> DataFrame:
    """Return actual, baseline and forecast sales per location over a holdout of `horizon_days`."""
    marts = open_marts(spark, source)
    series = marts.sales_series()
    holidays = marts.tables["us_holidays"]
    last_training_day = marts.run_date - SETTLING_PERIOD - timedelta(horizon_days)
    result = materialize(
        forecast.forecast_sales(series, holidays, last_training_day, horizon_days)
    )
    _report_metrics(marts, "forecast_errors", forecast.forecast_errors(result))
    return result


def labor_demand_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each location's daily labor demand as base hours plus hours per ticket."""
    marts = open_marts(spark, source)
    return staffing.fit_labor_demand(marts.sales_series(), marts.labor_series())


def staffing_plan(
    spark: SparkSession, source: Source, horizon_days: int = 28
) -> DataFrame:
    """Forecast each location's ticket counts and required labor hours for the coming weeks."""
    marts = open_marts(spark, source)
    sales = materialize(marts.sales_series())
    holidays = marts.tables["us_holidays"]
    last_known_day = marts.run_date - SETTLING_PERIOD
    return staffing.plan_hours(
        sales, marts.labor_series(), holidays, last_known_day, horizon_days
    )


def order_void_risk(
    spark: SparkSession, source: Source, holdout_months: int = 3
) -> DataFrame:
    """Score the void risk of recent months' orders with a model trained on earlier orders."""
    marts = open_marts(spark, source)
    features = materialize(void_risk.build_order_features(marts.tables["pos_orders"]))
    first_scored_day = add_months(lit(marts.run_date.replace(day=1)), -holdout_months)
    is_training = col("opened_date").cast("date") < first_scored_day
    model = void_risk.fit_void_risk(features.filter(is_training))
    scored = model.score(features.filter(~is_training))
    result = materialize(scored.select("order_id", "opened_date", "is_void", "risk"))
    auc = lit(void_risk.area_under_roc(result)).cast("double").alias("roc_area")
    _report_metrics(
        marts, "void_risk_quality", spark.range(1, numPartitions=1).select(auc)
    )
    return result


def ticket_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster orders into five visit segments by spend, length of stay and number of guests."""
    marts = open_marts(spark, source)
    result = segments.segment_visits(marts.tickets())
    _report_metrics(marts, "segment_profiles", segments.segment_profiles(result))
    return result
