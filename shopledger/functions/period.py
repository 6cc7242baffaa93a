"""Report periods.

A period covers whole calendar dates: from the first date at 00:00:00 to the
last date at 23:59:59.000, both inclusive. The rest of the last second falls
out, as in the shop's reports. The clock ("today") is always an argument.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days before today at which each preset starts; every preset ends today.
PRESET_DAYS = {"daily": 0, "weekly": 7, "monthly": 30, "yearly": 365}


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: dt.date | str, end: dt.date | str) -> "Period":
        return cls(_as_date(start), _as_date(end))

    @classmethod
    def preset(cls, name: str, today: dt.date | str) -> "Period":
        today = _as_date(today)
        return cls(today - dt.timedelta(days=PRESET_DAYS[name]), today)

    @property
    def low(self) -> str:
        return f"{self.start.isoformat()} 00:00:00"

    @property
    def high(self) -> str:
        return f"{self.end.isoformat()} 23:59:59"

    def contains(self, ts: Column) -> Column:
        """Predicate on a ``timestamp_ntz`` column; NULL times fall out."""
        lo = F.lit(self.low).cast("timestamp_ntz")
        hi = F.lit(self.high).cast("timestamp_ntz")
        return (ts >= lo) & (ts <= hi)
