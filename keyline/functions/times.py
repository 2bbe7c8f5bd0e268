"""Calendar helpers that use UTC whatever the session time zone is.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``;
days here are UTC days, so they are computed from epoch milliseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_millis(_col(ts)) / F.lit(DAY_MS)).cast("int"))


def utc_day_start(ts: str | Column) -> Column:
    """The timestamp of UTC midnight starting the day of ``ts``."""
    return F.timestamp_millis(F.floor(F.unix_millis(_col(ts)) / F.lit(DAY_MS)) * F.lit(DAY_MS))


def utc_timestamp(text: str) -> Column:
    """A literal timestamp given as UTC text, e.g. '2026-03-10 00:00:00'."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_millis(F.lit(int(moment.timestamp() * 1000)))
