"""Calendar expressions that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_of(timestamp: str) -> Column:
    """The first day of the month (UTC) in which a timestamp lies."""
    day = F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")
