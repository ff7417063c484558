"""Look-back intervals of the sales page.

Code 0, 1 and 2 keep the last 7, 30 and 365 days before ``as_of``; code 3
keeps all time. A sale is inside when ``sold_at >= as_of - days``; there is
no upper bound. ``as_of`` is always passed in, never read from the clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days looked back by interval codes 0, 1, 2; code 3 means all time.
INTERVAL_DAYS = {0: 7, 1: 30, 2: 365, 3: None}
ALL_INTERVALS = (0, 1, 2, 3)


def _as_datetime(as_of: dt.datetime | str) -> dt.datetime:
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    return as_of


def check_intervals(intervals: Iterable[int]) -> tuple[int, ...]:
    """Validate interval codes; anything but 0-3 is an error."""
    codes = tuple(intervals)
    for code in codes:
        if isinstance(code, bool) or not isinstance(code, int) or code not in INTERVAL_DAYS:
            raise ValueError(f"interval must be one of 0, 1, 2, 3, got {code!r}")
    if not codes:
        raise ValueError("at least one interval is needed")
    return codes


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal, independent of the Python and session zones."""
    text = _as_datetime(value).strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def interval_cutoff(interval: int, as_of: dt.datetime | str) -> dt.datetime | None:
    """The earliest sale time inside the interval, or None for all time."""
    check_intervals([interval])
    days = INTERVAL_DAYS[interval]
    return None if days is None else _as_datetime(as_of) - dt.timedelta(days=days)


def inside(sold_at: Column, interval: int, as_of: dt.datetime | str) -> Column:
    """Predicate of one interval, a literal cutoff Catalyst can push down."""
    cutoff = interval_cutoff(interval, as_of)
    if cutoff is None:
        return F.lit(True)
    return sold_at >= ntz_literal(cutoff)


def within_intervals(df: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
                     as_of: dt.datetime | str = "2024-12-22 00:00:00",
                     time_col: str = "sold_at", out_col: str = "interval") -> DataFrame:
    """One row per (interval, row inside it), the interval code in ``out_col``.

    A recent row appears under several codes. The explode runs in the same
    stage as the scan, so a following aggregation still combines map-side.
    """
    codes = check_intervals(intervals)
    ts = F.col(time_col)
    cutoffs = [interval_cutoff(code, as_of) for code in codes]
    if all(c is not None for c in cutoffs):
        # nothing older than the widest interval can qualify: a plain filter the
        # optimizer pushes below aggregates and into the scan
        df = df.where(ts >= ntz_literal(min(cutoffs)))
    member = [F.when(inside(ts, code, as_of), F.lit(code)) for code in codes]
    tagged = df.withColumn(out_col, F.explode(F.array_compact(F.array(*member))))
    return tagged.select(F.col(out_col).cast("int").alias(out_col),
                         *[c for c in df.columns])
