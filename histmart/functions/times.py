"""Snapshot timestamps and validity bounds. All results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel ``valid_to`` for current versions, as a SQL literal.
OPEN_END = "timestamp_ntz'9999-12-31 00:00:00'"

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def stamp_time(raw_timestamp: Column) -> Column:
    """The time of a stamp such as ``2024-07-01 02%3A41%3A52.5``, or null if it is unreadable."""
    decoded = F.replace(raw_timestamp, F.lit("%3A"), F.lit(":"))
    return F.when(decoded.rlike(_TIMESTAMP_PATTERN), decoded.try_cast("timestamp_ntz"))


def format_timestamp(timestamp_col: str) -> Column:
    """Format the named timestamp column as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = F.col(timestamp_col).cast("string")
    return F.rpad(F.rpad(text, F.greatest(F.length(text), F.lit(20)), "."), 26, "0")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert the named timestamp column to microseconds since the Unix epoch."""
    return F.expr(
        f"({timestamp_col} - timestamp_ntz'1970-01-01') div interval '0.000001' second"
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    since_epoch = F.expr("interval '0.000001' second") * F.unix_micros(timestamp)
    return F.expr("timestamp_ntz'1970-01-01'") + since_epoch


def time_literal(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    return F.expr(f"timestamp_ntz'{moment.isoformat()}'")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def query_timestamp() -> Column:
    """Return the current query's timestamp as ``timestamp_ntz`` in UTC."""
    return to_utc_ntz(F.current_timestamp())
