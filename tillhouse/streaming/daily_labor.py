"""Live daily hours, wages and shift counts from deduplicated time entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.clock import period_start
from tillhouse.marts import labor
from tillhouse.operators.joins import anti_join
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sinks.table import distinct_days
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream

COLUMNS = """business_id string, shift_date date, entry_count bigint, total_hours decimal(20, 4),
    total_wages decimal(33, 6), morning_shift_count bigint, evening_shift_count bigint"""


class LiveDailyLabor:
    """Maintains labor totals per location and day over deduplicated time entries.

    Duplicates share the original entry's date, so seen entries are stored in a table partitioned
    by `period` and each micro-batch is deduplicated against only the partitions it touches. The
    stream is stateless, and duplicates are detected no matter how late they arrive.
    """

    def __init__(
        self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES, period: str = "week"
    ):
        self.warehouse = warehouse
        self.rules = rules
        self.period = period
        self._seen = warehouse.control("seen_time_entries", "period")
        self._daily = warehouse.live("daily_labor")

    def read(self) -> DataFrame:
        """Return the current daily labor totals."""
        return self._daily.read_or_empty(COLUMNS)

    def start(
        self, time_entries: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over raw time entry rows."""
        entries = (
            labor.get_non_deleted_entries(time_entries, self.rules)
            .filter("time_entry_date IS NOT NULL")
            .withColumn("period", period_start("time_entry_date", self.period))
        )
        return start_stream(entries, self.warehouse, "daily_labor", self._merge, every)

    def _merge(self, batch_df: DataFrame, token: str) -> None:
        periods = distinct_days(batch_df, "period")
        new_entries = batch_df.distinct()
        if self._seen.exists():
            new_entries = anti_join(new_entries, self._seen.read(periods))
        totals = (
            self._seen.append(new_entries, token)
            .read(periods)
            .groupBy("business_id", col("time_entry_date").alias("shift_date"))
            .agg(count("*").alias("entry_count"), *labor.labor_measures())
        )
        self._daily.upsert(totals, totals.select("business_id", "shift_date"))
