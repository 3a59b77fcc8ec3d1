"""Calendar features derived from a date."""

from dataclasses import dataclass
from datetime import date

CALENDAR_FEATURES = (
    "day_of_week",
    "month",
    "quarter",
    "day_of_year",
    "week_of_year",
    "is_weekend",
    "holiday",
)

# Russian public holidays that fall on the same date every year, as (month, day).
FIXED_HOLIDAYS = (
    *((1, day) for day in range(1, 9)),
    (2, 23),
    (3, 8),
    (5, 1),
    (5, 9),
    (6, 12),
    (11, 4),
)


@dataclass(frozen=True)
class Calendar:
    """Holiday calendar. If `holidays` is None, the fixed public holidays apply to every year."""

    holidays: frozenset[date] | None = None

    def covers(self, year: int) -> bool:
        """Return whether the calendar has any holidays in `year`."""
        return self.holidays is None or any(
            holiday.year == year for holiday in self.holidays
        )

    def is_holiday(self, day: str) -> str:
        """Build a holiday predicate. Uses `IN` rather than a join so it also works inside lambdas over future dates."""
        if self.holidays is None:
            month_day_codes = ", ".join(
                str(100 * month + day_of_month)
                for month, day_of_month in FIXED_HOLIDAYS
            )
            return f"(100 * month({day}) + dayofmonth({day}) IN ({month_day_codes}))"
        date_literals = ", ".join(
            f"DATE '{holiday}'" for holiday in sorted(self.holidays)
        )
        return f"({day} IN ({date_literals}))" if date_literals else "false"

    def features(self, day: str) -> dict[str, str]:
        """Return an integer expression for each of `CALENDAR_FEATURES`. Monday is 0 and weeks are ISO weeks."""
        date_parts = [
            f"{part}({day})"
            for part in ("weekday", "month", "quarter", "dayofyear", "weekofyear")
        ]
        flags = [f"int({is_weekend(day)})", f"int({self.is_holiday(day)})"]
        return dict(zip(CALENDAR_FEATURES, date_parts + flags, strict=True))


def is_weekend(day: str) -> str:
    """Build a predicate that is true on Saturday and Sunday."""
    return f"(weekday({day}) >= 5)"
