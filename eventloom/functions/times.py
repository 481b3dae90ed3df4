"""Epoch-millisecond and local-date arithmetic that ignores the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# timestamp_millis overflows beyond about +-292 thousand years; such values are
# treated as unreadable instead of failing the job.
_MAX_MS = 9_000_000_000_000_000

# The last millisecond of year 9999, the latest event time accepted.
MAX_EVENT_MS = 253_402_300_799_999


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def millis_to_timestamp(ms: Column) -> Column:
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(ms))


def local_date_of_millis(ms: Column, tz: str) -> Column:
    """Calendar date of an epoch-millisecond instant in time zone tz; null beyond the range of timestamps."""
    utc_wall = F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_add("MILLISECOND", ms, _epoch_ntz()))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of a timestamp in time zone tz."""
    return local_date_of_millis(F.unix_millis(ts), tz)


def month_number(d: Column) -> Column:
    """yyyyMM of a date as an integer."""
    return (F.year(d) * 100 + F.month(d)).cast("int")
