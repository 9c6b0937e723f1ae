"""The chain's business rules and default job dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, time, timedelta
from typing import NamedTuple


class ClockRange(NamedTuple):
    """An inclusive range of local times of day."""

    start: time
    end: time


class DayRange(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    def dates(self) -> list[date]:
        """Return every date in the range, or an empty list if it ends before it starts."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def split(self, max_days: int) -> list[DayRange]:
        """Split the range into consecutive chunks of at most `max_days` days."""
        starts = self.dates()[::max_days]
        return [
            DayRange(day, min(day + timedelta(max_days - 1), self.last))
            for day in starts
        ]


@dataclass(frozen=True)
class Rules:
    """Chain-specific configuration for the marts."""

    brand: str = "corner mart"
    first_summary_day: date = date(2024, 9, 1)
    # Fixed UTC offset, with no daylight saving adjustment.
    local_offset_hours: int = -7
    # Meal periods, matched against the time a ticket was opened.
    lunch: ClockRange = ClockRange(time(11), time(14))
    dinner: ClockRange = ClockRange(time(17), time(22))
    # Time ranges in which a clock-in or clock-out counts towards a shift.
    morning_clock_in: ClockRange = ClockRange(time(0), time(12))
    morning_clock_out: ClockRange = ClockRange(time(13), time(16))
    evening_clock_in: ClockRange = ClockRange(time(14), time(15))
    evening_clock_out: ClockRange = ClockRange(time(20), time.max)

    def summary_days(self, run_date: date) -> DayRange:
        """Return the summary date range, which always includes `first_summary_day`."""
        return DayRange(self.first_summary_day, max(self.first_summary_day, run_date))


DEFAULT_RULES = Rules()

# UTC offset that defines extract dates, which differ from local dates.
EXTRACT_OFFSET_HOURS = 4

# The run date of the historical data, and the subsequent extract dates in the feeds.
RUN_DATE = date(2025, 11, 3)
FEED_DAYS = DayRange(date(2025, 11, 3), date(2025, 12, 31))
