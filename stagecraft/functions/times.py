"""Wall-clock times as literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: dt.datetime) -> Column:
    """The given date and time without a time zone, whatever zone the machine or
    the session is in (``F.lit`` shifts a datetime by their difference)."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
