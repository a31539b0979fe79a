"""Column expressions for dates and timestamps.

An *instant* is a ``timestamp``; a *wall-clock time* is a ``timestamp_ntz``. Conversions between
them always use an explicit UTC offset, so results do not depend on the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    element_at,
    floor,
    hour,
    lit,
    month,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Inclusive range of hours classified as daytime.
DAYTIME_HOURS = (6, 17)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to ``timestamp_ntz``; ``lit`` would use the system time zone."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_clock(instant: Column, offset_seconds: Column | int = 0) -> Column:
    """Convert ``instant`` to wall-clock time at ``offset_seconds`` east of UTC."""
    micros = unix_micros(instant) + lit(offset_seconds).cast("long") * 1_000_000
    return timestamp_add("MICROSECOND", micros, _epoch())


def utc_instant(clock: Column) -> Column:
    """Convert a wall-clock time to an instant, interpreting it as UTC."""
    return timestamp_seconds(elapsed_seconds(_epoch(), clock))


def utc_date(instant: Column) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(instant: Column) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(instant) / SECONDS_PER_HOUR)


def utc_hour(instant: Column) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return pmod(epoch_hour(instant), lit(24)).cast("int")


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date; return null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_wall_clock(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_wall_clock(clock: Column) -> Column:
    """Format a wall-clock time as ``yyyy-MM-dd HH:mm:ss``.

    ``date_format`` uses the session time zone and would shift times in a daylight-saving gap.
    """
    return substring_index(clock.cast("string"), ".", 1)


def month_start(clock: Column) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted label."""
    return trunc(clock.cast("date"), "month")


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def weekday_number(clock: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(clock.cast("date")) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the full English name for a :func:`weekday_number`."""
    return element_at(lit(list(WEEKDAYS)), iso_weekday)


def time_of_day(clock: Column) -> Column:
    """Return ``Day`` from 06:00 (inclusive) to 18:00 (exclusive), otherwise ``Night``."""
    is_daytime = hour(clock).between(*DAYTIME_HOURS)
    return when(is_daytime, "Day").when(~is_daytime, "Night")


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age on ``as_of``. In non-leap years, a 29 February birthday falls on 1 March."""
    is_before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birth_date) - is_before_birthday.cast("int")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return fractional days from ``start`` to ``end``, using 86,400 seconds per day."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def _epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))
