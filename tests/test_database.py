"""Test conforming tables from an existing database to the expected schema."""

from __future__ import annotations

import pytest

from tests.support import assert_tables_equal, make_time_entry, make_dataframe, values
from tillhouse.sources.existing import MissingColumn, conform_to_schema

EDGE_CASE_ENTRIES = [
    {},
    make_time_entry(
        "a", employee_id="", restaurant_name=" 달여울솥 🙂 ", regular_hours="-0.0001"
    ),
    make_time_entry(
        "b", in_date="2025-03-09 02:30:00.123456", modified_date="2025-01-01 10:00:00.5"
    ),
    make_time_entry(
        "b",
        business_date="2025-12-31",
        modified_date="2025-06-01",
        breaks="long " * 20_000,
    ),
]


@pytest.mark.parametrize(
    "written", ["'20251231'", "20251231", "20251231.00", "'2025-12-31'"]
)
def test_conforms_date_formats_and_renamed_numeric_flag(spark, written):
    expected_df = make_dataframe(
        spark, "time_entries", [make_time_entry("a", business_date="2025-12-31")]
    )
    source_df = expected_df.selectExpr(
        "* EXCEPT (business_date, deleted)", f"{written} businessDate", "0 isGone"
    )
    assert_tables_equal(
        conform_to_schema(source_df, "time_entries", {"deleted": "isGone"}), expected_df
    )
    with pytest.raises(MissingColumn, match="no column for deleted,"):
        conform_to_schema(source_df, "time_entries")
