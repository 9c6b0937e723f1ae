"""Row-level business rules for filtering and classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, expr, floor, lit, lower, when

from tillhouse.functions.clock import is_in_time_range
from tillhouse.rules import DEFAULT_RULES, Rules

# A business is identified by location ID, name and address. Its type is derived from the name.
BUSINESS_KEY = ("business_id", "business_name", "business_address")
BUSINESS_COLUMNS = (*BUSINESS_KEY, "business_type")


def business_key() -> list[Column]:
    """Return the raw location columns aliased to their mart names."""
    return [
        col("restaurant_external_id").alias("business_id"),
        col("restaurant_name").alias("business_name"),
        col("restaurant_address").alias("business_address"),
    ]


def business_type(name_col: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return GROCERY if the name contains the brand, else RESTAURANT (including for NULL names)."""
    return when(lower(name_col).contains(rules.brand.lower()), "GROCERY").otherwise(
        "RESTAURANT"
    )


def belongs_to_brand(name_col: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the name starts with the brand, ignoring case but not spaces or accents."""
    return lower(name_col).startswith(rules.brand.lower())


def null_if_business_key_missing(timestamp_col: str) -> Column:
    """Return `timestamp_col`, or NULL if the business ID, name or address is NULL.

    Such a business still appears in the summaries, but its rows match no date, so its totals are 0.
    """
    has_complete_key = " AND ".join(f"{name} IS NOT NULL" for name in BUSINESS_KEY)
    return when(expr(has_complete_key), col(timestamp_col))


def is_valid_order() -> Column:
    """Check that an order is not deleted, is not a test order and has no void date.

    Rows with a NULL flag do not pass, and the `voided` column is ignored.
    """
    return ~col("deleted") & ~col("created_in_test_mode") & col("void_date").isNull()


def is_true(flag_col: str) -> Column:
    """Check whether the flag is true, treating NULL as false."""
    return col(flag_col).eqNullSafe(True)


def is_non_empty(text_col: str) -> Column:
    """Check whether the column is neither NULL nor an empty string."""
    return col(text_col).isNotNull() & (col(text_col) != "")


def daypart(opened_col: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a local opening time as 'lunch', 'dinner' or 'other'."""
    return (
        when(is_in_time_range(opened_col, rules.lunch), "lunch")
        .when(is_in_time_range(opened_col, rules.dinner), "dinner")
        .otherwise("other")
    )


def _shift_flag(hours_col: str, matches_shift: Column) -> Column:
    """Flag entries that match a shift, excluding those under one hour. NULL is treated as false."""
    return coalesce((floor(hours_col) != 0) & matches_shift, lit(False))


def worked_morning(
    clock_in_col: str, clock_out_col: str, hours_col: str, rules: Rules
) -> Column:
    """Check whether the local clock-in or clock-out is in its morning range."""
    clock_in_matches = is_in_time_range(clock_in_col, rules.morning_clock_in)
    clock_out_matches = is_in_time_range(clock_out_col, rules.morning_clock_out)
    return _shift_flag(hours_col, clock_in_matches | clock_out_matches)


def worked_evening(
    clock_in_col: str, clock_out_col: str, hours_col: str, rules: Rules
) -> Column:
    """Check whether the local clock-in or clock-out is in its evening range.

    Entries that end the next day also count as evening shifts.
    """
    clock_in_matches = is_in_time_range(clock_in_col, rules.evening_clock_in)
    clock_out_matches = is_in_time_range(clock_out_col, rules.evening_clock_out)
    is_overnight = (
        datediff(col(clock_out_col).cast("date"), col(clock_in_col).cast("date")) == 1
    )
    return _shift_flag(hours_col, clock_in_matches | clock_out_matches | is_overnight)
