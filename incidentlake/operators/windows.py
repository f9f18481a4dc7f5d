"""Per-entity time-ordered features: lags, rolling statistics, changes.

All frames are ROWS frames over ``Window.partitionBy(keys).orderBy(order)``:
on a sparse panel a missing month is skipped, not treated as zero.  The
window runs on the panel (entities x periods), never on raw incidents, so a
partition holds at most one entity's periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(keys, order) -> Window:
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def lag_of(value: str, k: int, w: Window) -> Column:
    return F.lag(F.col(value), k).over(w)


def rolling(value: str, n: int, w: Window, stat: str = "mean", min_periods: int | None = None) -> Column:
    """Mean or sample deviation over the current row and the n-1 before it.

    Null until the frame holds ``min_periods`` (default n) non-null values.
    """
    frame = w.rowsBetween(-(n - 1), 0)
    fn = {"mean": F.avg, "std": F.stddev_samp, "sum": F.sum}[stat]
    need = n if min_periods is None else min_periods
    return F.when(F.count(F.col(value)).over(frame) >= need, fn(F.col(value)).over(frame))


def trailing_mean(value: str, n: int, w: Window) -> Column:
    """Mean of up to n earlier rows, excluding the current one."""
    return F.avg(F.col(value)).over(w.rowsBetween(-n, -1))


def pct_change(value: Column, base: Column) -> Column:
    """value / base - 1, null on a null or zero base."""
    return F.when(base.isNotNull() & (base != 0), value.cast("double") / base.cast("double") - 1)


def add_lags(df: DataFrame, keys, order, value: str, lags=(1, 3, 12), prefix: str = "lag_") -> DataFrame:
    w = ordered(keys, order)
    return df.withColumns({f"{prefix}{k}": lag_of(value, k, w).cast("double") for k in lags})


def increase_flag(value: Column, previous: Column) -> Column:
    """1 when the value rose against the previous row, else 0 (first row 0)."""
    return F.when(previous.isNotNull() & (value > previous), 1).otherwise(0)
