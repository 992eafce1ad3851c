"""Times as UTC instants, whatever the session time zone.

Every time in the tables is a UTC instant. Spark renders and truncates
timestamps in the session time zone, so text renderings and calendar
truncations go through these helpers to stay in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.text import col_


def utc_text(ts, fmt: str) -> Column:
    """The instant rendered as UTC wall-clock text in the datetime pattern ``fmt``."""
    return F.date_format(F.to_utc_timestamp(col_(ts), F.current_timezone()), fmt)


def utc_month(ts) -> Column:
    """The instant at which the UTC calendar month of ``ts`` starts."""
    wall = F.to_utc_timestamp(col_(ts), F.current_timezone())
    return F.from_utc_timestamp(F.date_trunc("month", wall), F.current_timezone())


def utc_instant(text: str) -> Column:
    """A literal 'yyyy-MM-dd HH:mm:ss' read as a UTC instant."""
    return F.lit(text.strip().replace(" ", "T") + "Z").cast("timestamp")
