"""Strict date parsing and calendar helpers. Nothing here depends on the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_replace,
    weekday,
    when,
    year,
)

_YEAR = r"(?<year>(?!0000)\d{4})"
_DASHED = _YEAR + r"-(?<month>\d\d?)-(?<day>\d\d?)"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"

# Date pattern for each trap form origin.
ORIGIN_FORMATS = {
    "CSV": r"(?<day>\d\d?)/(?<month>\d\d?)/" + _YEAR,  # 18/7/2025
    "CSVL": _YEAR + r"(?<month>\d\d)(?<day>\d\d)",  # 20250718
    "BD": _DASHED,  # 2025-07-18
    "API": f"{_DASHED}T{_TIME}",  # 2025-07-18T07:15:00
}
OTHER_ORIGIN_FORMAT = f"{_DASHED} {_TIME}"  # 2025-07-18 07:15:00


def _parse_date(text: Column, pattern: str) -> Column:
    anchored = rf"\A{pattern}\z"
    return when(
        text.rlike(anchored),
        regexp_replace(text, anchored, "${year}-${month}-${day}").try_cast("date"),
    )


def parse_entry_date(text: Column, origin: Column) -> Column:
    """Parse a trap form date, returning null unless all of ``text`` is a valid date in its origin's format."""
    parsed = _parse_date(text, OTHER_ORIGIN_FORMAT)
    for name, pattern in ORIGIN_FORMATS.items():
        parsed = when(origin == name, _parse_date(text, pattern)).otherwise(parsed)
    return parsed


def parse_forecast_date(text: Column) -> Column:
    """Parse a forecast date such as ``2025-07-21T00:00:00``, returning null if invalid."""
    return _parse_date(text, ORIGIN_FORMATS["API"])


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(text.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), text.try_cast("date"))


def date_array(dates: Sequence[date]) -> Column:
    """Build a date array literal with a single ``expr`` call, regardless of the number of dates."""
    return expr("array({})".format(", ".join(f"DATE '{day}'" for day in dates))).cast(
        "array<date>"
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def hour_start(ts: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour; ``date_trunc`` would shift values in a daylight-saving gap."""
    return make_timestamp_ntz(year(ts), month(ts), F.day(ts), hour(ts), lit(0), lit(0))
