"""Null-safe sum and ratio helpers shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DataType

from tillhouse.schemas import MONEY_SUM


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: str | Column, data_type: DataType = MONEY_SUM) -> Column:
    """Replace NULL with 0 and cast to `data_type`."""
    return coalesce(_to_column(value), lit(0)).cast(data_type.simpleString())


def total(value: str | Column, data_type: DataType = MONEY_SUM) -> Column:
    """Return the sum of the non-null values as `data_type`, or 0 if there are none."""
    return coalesce_zero(F.sum(value), data_type)


def safe_divide(dividend: str | Column, divisor: str | Column) -> Column:
    """Return the unrounded quotient as a double, or NULL if the divisor is 0 or NULL."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )
