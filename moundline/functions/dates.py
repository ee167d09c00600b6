"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def season() -> Column:
    """Return the season of a pitch, defined as the calendar year of ``game_date``."""
    return F.year("game_date").alias("season")


def parse_iso_date(col_name: str) -> Column:
    """Parse a string column as a date; return null unless it is a valid, exact YYYY-MM-DD date."""
    return F.when(
        F.col(col_name).rlike(rf"\A{ISO_DATE}\z"), F.col(col_name).try_cast("date")
    )


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
    )


def truncate_to_utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(_SECONDS_PER_HOUR))
    )


def normalize_date(col_name: str, source_type: str) -> Column:
    """Convert a date, string, timestamp or epoch-nanosecond column to a date."""
    if source_type == "bigint":
        return to_utc_date(f"timestamp_micros({col_name} div 1000)")
    if source_type == "timestamp":
        return to_utc_date(col_name)
    return F.col(col_name).cast("date")
