"""Column expressions for UTC timestamps, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSTANT_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)
_DAY_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def to_micros(span: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return span // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, length: timedelta) -> Column:
    """Return the timestamp's bucket index, counting buckets of ``length`` from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(to_micros(length))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def format_instant(timestamp: Column | str) -> Column:
    """The instant written like ``2025-03-01T08:00:00.000000Z``; the empty string for null."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return F.when(F.isnull(timestamp), "").otherwise(
        F.to_csv(F.struct(timestamp), options)
    )


def parse_instant(text: Column) -> Column:
    """The instant written exactly like ``2025-03-01T08:00:00Z``; null for any other text."""
    return F.when(text.rlike(_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_day_first(text: Column) -> Column:
    """Parse a UTC timestamp formatted exactly like ``28/02/2025 08:33``, or return null."""
    iso_text = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1T$4:00Z")
    return F.when(text.rlike(_DAY_FIRST_PATTERN), parse_instant(iso_text))
