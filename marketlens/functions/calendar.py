"""Local time and reporting period expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from marketlens.functions.expressions import sql_literal
from marketlens.period import Period
from marketlens.rules import BUSINESS_TIME_ZONE

# Grain with a single period covering all rows, including those with a null date.
ALL = "all"
GRAINS = ("day", "week", "month", "quarter", "year", ALL)

SECONDS_PER_DAY = 86_400


def _local_seconds_sql(utc_timestamp: str, time_zone: str) -> str:
    # from_utc_timestamp resolves the zone once per task; convert_timezone does so for every row.
    instant = f"timestamp_seconds(to_unix_timestamp({utc_timestamp}))"
    return f"unix_seconds(from_utc_timestamp({instant}, {sql_literal(time_zone)}))"


def to_local_time(utc_timestamp: str, time_zone: str = BUSINESS_TIME_ZONE) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to local time in ``time_zone``, accounting for DST."""
    offset = f"{_local_seconds_sql(utc_timestamp, time_zone)} - to_unix_timestamp({utc_timestamp})"
    return expr(f"{utc_timestamp} + INTERVAL 1 SECOND * ({offset})")


def to_local_date(utc_timestamp: str, time_zone: str = BUSINESS_TIME_ZONE) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the local date in ``time_zone``."""
    epoch_days = f"int(floor({_local_seconds_sql(utc_timestamp, time_zone)} / {SECONDS_PER_DAY}))"
    return expr(f"date_from_unix_date({epoch_days})")


def to_utc_ntz(instant: str) -> Column:
    """Convert an instant to a UTC TIMESTAMP_NTZ, as stored in the tables."""
    return expr(
        f"TIMESTAMP_NTZ'1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({instant})"
    )


def elapsed_days(start: str, end: str) -> Column:
    """Return the time between two timestamps in fractional days."""
    # timestampdiff would interpret both in the session time zone and include its DST transitions.
    return expr(f"double(CAST({end} - {start} AS DECIMAL(18, 6))) / {SECONDS_PER_DAY}")


def weekday(day: str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return expr(f"bigint(dayofweek({day}) - 1)")


def date_in_period(day: str, period: Period | None) -> Column:
    """Return whether ``day`` is in ``period``. With no period, all rows match, even null dates."""
    if period is None:
        return lit(True)
    return expr(
        f"{day} >= {sql_literal(period.start)} AND {day} < {sql_literal(period.end)}"
    )


def timestamp_in_period(
    utc_timestamp: str, period: Period, time_zone: str = BUSINESS_TIME_ZONE
) -> Column:
    """Return whether the local date of a UTC TIMESTAMP_NTZ is in ``period``.

    Converting the bounds instead of the column allows predicate pushdown to the Parquet scan.
    """
    start, end = (
        f"convert_timezone({sql_literal(time_zone)}, 'UTC', TIMESTAMP_NTZ'{day.isoformat()}')"
        for day in (period.start, period.end)
    )
    return expr(f"{utc_timestamp} >= {start} AND {utc_timestamp} < {end}")


def period_start(day: str, grain: str) -> Column:
    """Truncate ``day`` to the start of its period. Weeks start on Monday; ``all`` returns null."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {GRAINS}")
    if grain == ALL:
        return expr("date(NULL)")
    return expr(day if grain == "day" else f"trunc({day}, '{grain}')")


def period_label(day: str, grain: str) -> Column:
    """Format ``day`` as a period label such as 2017-01, 2017-Q1 or 2017, or ``all`` if null."""
    pattern = {"month": "yyyy-MM", "quarter": "yyyy-'Q'Q", "year": "yyyy"}[grain]
    return expr(f"coalesce(date_format({day}, {sql_literal(pattern)}), '{ALL}')")
