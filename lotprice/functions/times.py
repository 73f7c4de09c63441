"""Event-time parsing and day arithmetic.

Event times are zone-less wall-clock values, kept as ``TIMESTAMP_NTZ`` so no
session time zone ever shifts them. Parsing validates the text shape with a
regular expression and casts it year-first with ``try_cast``, which returns
null for impossible dates and times (31-02, month 0, hour 24).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d-M-yyyy H:m:s with optional zero padding, as the sensor feed writes it.
DAY_FIRST_PATTERN = r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:[0-5]?\d\z"
# yyyy-MM-dd HH:mm:ss, strictly padded, as the feature feed writes it.
YEAR_FIRST_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_first_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """``LastUpdatedDate`` + ' ' + ``LastUpdatedTime`` read day-first.

    Null when either part is null, when a field is missing (``08:05``), when the
    date is year-first, or when the date or time does not exist.
    """
    date_col, time_col = _as_col(date_col), _as_col(time_col)
    text = F.concat(date_col, F.lit(" "), time_col)
    month = F.substring_index(F.substring_index(date_col, "-", 2), "-", -1)
    year_first = F.concat(F.substring_index(date_col, "-", -1), F.lit("-"), month, F.lit("-"),
                          F.substring_index(date_col, "-", 1), F.lit(" "), time_col)
    return F.when(text.rlike(DAY_FIRST_PATTERN), year_first.try_cast("timestamp_ntz"))


def year_first_timestamp(col: Column | str) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` -> TIMESTAMP_NTZ, null when unreadable."""
    text = _as_col(col)
    return F.when(text.rlike(YEAR_FIRST_PATTERN), text.try_cast("timestamp_ntz"))


def day_end(ts: Column | str) -> Column:
    """The midnight that ends the calendar day of ``ts`` (TIMESTAMP_NTZ)."""
    return F.date_add(F.to_date(_as_col(ts)), 1).cast("timestamp_ntz")


def day_key(ts: Column | str) -> Column:
    """The day of ``ts`` as text ``yyyy-MM-dd'T00:00:00'``."""
    return F.date_format(_as_col(ts), "yyyy-MM-dd'T00:00:00'")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock timestamp (no zone)."""
    ts = _as_col(ts)
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """The wall-clock timestamp so many seconds after 1970-01-01 00:00 (no zone)."""
    return (F.lit("1970-01-01").cast("timestamp_ntz")
            + F.make_dt_interval(secs=_as_col(seconds).cast("decimal(18,6)")))
