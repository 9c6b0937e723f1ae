"""Predict the probability that an order is voided, using features available when it is opened.

The model starts from the overall void rate and fits the features sequentially. For each level of a
feature, it multiplies the rate by the ratio of observed to currently expected voids, shrunk
towards 1. The shrinkage strength is estimated from the overdispersion across the feature's levels
(empirical Bayes). Uninformative features therefore drop out, and unseen levels have no effect.
Fitting takes one aggregation per feature, and the factors are stored as DataFrames, so
high-cardinality features such as the server id are supported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, least, lit

from tillhouse.sinks.scratch import materialize

# Features in fitting order, from coarsest to most granular.
FEATURES = {
    "channel": "source",
    "location": "restaurant_external_id",
    "party": "least(number_of_guests, 8)",
    "hour": "hour(opened_date)",
    "server": "server_id",
}


def build_order_features(orders: DataFrame) -> DataFrame:
    """Return one row per order with its features at opening and whether any version is voided."""
    feature_cols = [
        "opened_date",
        "source",
        "number_of_guests",
        "server_id",
        "restaurant_external_id",
    ]
    return (
        orders.dropna(subset=["order_id", "opened_date"])
        .groupBy("order_id")
        .agg(
            *[F.min(name).alias(name) for name in feature_cols],
            bool_or(col("void_date").isNotNull()).alias("is_void"),
        )
    )


@dataclass(frozen=True)
class VoidRiskModel:
    """The overall void rate and a lookup table of `level` and `factor` per significant feature."""

    base_rate: float
    factors: dict[str, DataFrame]

    def with_rate(self, features: DataFrame) -> DataFrame:
        """Add `rate`, the expected number of voids for each order."""
        result = features.withColumn("rate", lit(self.base_rate))
        for name, factor_table in self.factors.items():
            result = (
                result.join(factor_table, expr(f"{FEATURES[name]} <=> level"), "left")
                .withColumn("rate", expr("rate * coalesce(factor, 1)"))
                .drop("level", "factor")
            )
        return result

    def score(self, features: DataFrame) -> DataFrame:
        """Add `risk`, the predicted void probability. The `is_void` label is not used or needed."""
        return (
            self.with_rate(features)
            .withColumn("risk", least("rate", lit(1.0)))
            .drop("rate")
        )


def _estimate_factor_variance(level_counts: DataFrame) -> float:
    """Estimate the variance of the true factors. Return 0 unless it exceeds two standard errors."""
    excess, scale = level_counts.selectExpr(
        "sum(pow(seen - expected, 2) - seen)", "sum(pow(expected, 2))"
    ).first()
    return excess / scale if scale and excess > 2 * (2 * scale) ** 0.5 else 0.0


def fit_void_risk(train_df: DataFrame) -> VoidRiskModel:
    """Fit the model on the output of `build_order_features`, scanning it once per feature."""
    void_count, order_count = train_df.selectExpr(
        "count_if(is_void)", "count(*)"
    ).first()
    model = VoidRiskModel((void_count + 0.5) / (order_count + 1), {})
    for name, feature_sql in FEATURES.items():
        level_counts = materialize(
            model.with_rate(train_df)
            .groupBy(expr(feature_sql).alias("level"))
            .agg(count_if("is_void").alias("seen"), F.sum("rate").alias("expected"))
        )
        if variance := _estimate_factor_variance(level_counts):
            factor = (col("seen") + 1 / variance) / (col("expected") + 1 / variance)
            factor_table = level_counts.select("level", factor.alias("factor"))
            model = VoidRiskModel(
                model.base_rate, {**model.factors, name: factor_table}
            )
    return model


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of the risk scores, or None unless both classes are present."""
    if scored.select("is_void").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return evaluator.evaluate(scored.selectExpr("risk", "double(is_void) AS label"))
