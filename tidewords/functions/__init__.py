"""Column expressions shared by the operators: word splitting, tokenizing and
the portable bucket hash used by the sketches and filters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp literal for ``text`` read as UTC (``YYYY-MM-DD HH:MM:SS``)."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")
