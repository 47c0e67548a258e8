"""Calendar days and instants in UTC, independent of the session time zone.

Load days are UTC calendar days of the landing stamp, and "midnight" means midnight UTC. Spark's
``to_date`` and date-to-timestamp casts follow ``spark.sql.session.timeZone``; these helpers go
through epoch seconds instead, so results do not depend on how the session is configured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / _DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant at which a calendar day starts in UTC."""
    return F.timestamp_seconds(F.unix_date(_c(day)).cast("bigint") * _DAY)


def utc_instant(moment: dt.datetime) -> Column:
    """A fixed moment given as a naive UTC or an aware datetime, as a timestamp literal."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(aware.timestamp() * 1_000_000)))
