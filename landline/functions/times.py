"""Points in time without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(moment: dt.datetime) -> Column:
    """``moment`` as ``timestamp_ntz``, whatever the session's or the process's time zone is."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
