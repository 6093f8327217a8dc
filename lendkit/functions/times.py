"""Timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_micros

MICROSECONDS_PER_HOUR = 3_600_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    micros = unix_micros(timestamp)
    per_day = 24 * MICROSECONDS_PER_HOUR
    return date_from_unix_date(
        ((micros - pmod(micros, lit(per_day))) / per_day).cast("int")
    )
