"""Timestamp and calendar period helpers.

All timestamps in the mart are `timestamp_ntz`. Nothing here depends on the session time zone, so
results are the same wherever a job runs.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from swathmart.functions.text import cast_if_matches

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
MINUTE_PATTERN = "[ T]([01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_PATTERN = rf"{DATE_PATTERN}{MINUTE_PATTERN}:[0-5][0-9](\.[0-9]{{1,6}})?"

# SQL templates that map a date to its period label. Weeks are ISO weeks: 2024-12-30 is `2025-01`.
_PERIOD_LABEL_EXPRS = {
    "till_now": "nvl2({day}, 'All Time', NULL)",
    "daily": "string({day})",
    "weekly": "concat(extract(YEAROFWEEK FROM {day}), '-', lpad(weekofyear({day}), 2, '0'))",
    "monthly": "left(string({day}), 7)",
    "yearly": "left(string({day}), 4)",
}
PERIODS = tuple(_PERIOD_LABEL_EXPRS)

_WHOLE_SECONDS_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | None) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` alone would apply the system time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def interval_literal(length: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return F.expr(f"INTERVAL {length // timedelta(microseconds=1)} MICROSECONDS")


def parse_time(text: str) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS[.ffffff]` with a space or `T` separator; null if invalid."""
    return cast_if_matches(text, _TIME_PATTERN, "timestamp_ntz")


def day_of(timestamp: str) -> Column:
    """Extract the date from a timestamp."""
    return F.expr(f"date({timestamp})")


def is_on_days(timestamp: str, days: Iterable[date]) -> Column:
    """Return whether a timestamp falls on one of the given dates."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(
        f"date({timestamp}) IN ({date_literals})" if date_literals else "false"
    )


def month_of(day: date) -> int:
    """Return a date's month as a `YYYYMM` integer."""
    return day.year * 100 + day.month


def month_number(timestamp: str) -> Column:
    """Return a timestamp's month as a `YYYYMM` integer."""
    return F.expr(f"year({timestamp}) * 100 + month({timestamp})")


def month_label(timestamp: str) -> Column:
    """Return a timestamp's month as a `YYYY-MM` string."""
    return F.expr(_PERIOD_LABEL_EXPRS["monthly"].format(day=f"date({timestamp})"))


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def format_whole_seconds(timestamp: Column) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS`, truncating fractional seconds."""
    return F.substring(timestamp.cast("string"), 1, _WHOLE_SECONDS_LENGTH)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SS`, appending six-digit microseconds only if nonzero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    has_fraction = F.length(text) > _WHOLE_SECONDS_LENGTH
    padded = F.rpad(text, _WHOLE_SECONDS_LENGTH + len(".ffffff"), "0")
    return F.when(has_fraction, padded).otherwise(text)


def explode_periods(periods: Iterable[str], **date_exprs: str) -> Column:
    """Explode into one row per `period_type`, so that all periods can be computed in one pass.

    Each keyword argument adds a column of that name with the period label of its date expression.
    """

    def build_struct(period: str) -> str:
        labels = (
            f"{_PERIOD_LABEL_EXPRS[period].format(day=day)} AS {name}"
            for name, day in date_exprs.items()
        )
        return f"struct('{period}' AS period_type, {', '.join(labels)})"

    return F.expr(f"inline(array({', '.join(map(build_struct, periods))}))")
