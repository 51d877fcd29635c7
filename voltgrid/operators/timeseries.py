"""Per-series window operators: gap filling, streaks, lags and rolling spread.

All are ``Window`` expressions partitioned by the series key and ordered by
time, so each series is sorted once inside its partition and no extra
shuffle is added beyond the one that groups a series together.  Frames never
end at ``unboundedFollowing``: looking ahead uses a descending running frame,
which Spark evaluates in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interpolate_linear(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: str) -> DataFrame:
    """Fill NULLs linearly by row position between the nearest observed values.

    Within each ``by`` group in ``order``: a NULL between two observed values
    lies on the straight line between them (row positions, not time gaps);
    NULLs after the last observed value repeat it; NULLs before the first stay
    NULL.  Observed values never change.
    """
    fwd = Window.partitionBy(*by).orderBy(F.col(order).asc())
    back = Window.partitionBy(*by).orderBy(F.col(order).desc())
    past = fwd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumn("_pos", F.row_number().over(fwd))
    for c in cols:
        seen = F.when(F.col(c).isNotNull(), F.col("_pos"))
        out = out.withColumns({
            f"_{c}_pv": F.last(F.col(c), ignorenulls=True).over(past),
            f"_{c}_pp": F.last(seen, ignorenulls=True).over(past),
        })
    for c in cols:
        seen = F.when(F.col(c).isNotNull(), F.col("_pos"))
        out = out.withColumns({
            f"_{c}_nv": F.last(F.col(c), ignorenulls=True).over(ahead),
            f"_{c}_np": F.last(seen, ignorenulls=True).over(ahead),
        })
    fills = {}
    for c in cols:
        pv, pp, nv, np_ = (F.col(f"_{c}_{s}") for s in ("pv", "pp", "nv", "np"))
        line = pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp)
        fills[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pp.isNotNull() & np_.isNotNull(), line)
            .when(pp.isNotNull(), pv)
        )
    out = out.withColumns(fills)
    helpers = ["_pos"] + [f"_{c}_{s}" for c in cols for s in ("pv", "pp", "nv", "np")]
    return out.drop(*helpers)


def streak_flag(cond: Column, by: Sequence[str], order: str, n: int = 3) -> Column:
    """True when ``cond`` holds on this row and the ``n - 1`` rows before it.

    Rows are counted, not dates; a NULL condition counts as false, and the
    first ``n - 1`` rows of a series are false.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)
    hits = F.sum(F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)).over(w)
    return hits >= n


def add_lags(df: DataFrame, cols: dict, by: Sequence[str], order: str) -> DataFrame:
    """Add ``{name: (column, k)}`` lag columns: the value ``k`` rows earlier in the series."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumns({name: F.lag(F.col(src), k).over(w) for name, (src, k) in cols.items()})


def rolling_std(col: str, by: Sequence[str], order: str, n: int = 3, min_periods: int = 2) -> Column:
    """Sample standard deviation of the non-NULL values among this row and the ``n - 1`` before.

    NULL when fewer than ``min_periods`` values are non-NULL.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(F.col(col)).over(w) >= min_periods, F.stddev_samp(F.col(col)).over(w))


def running_total(events: DataFrame, by: list[str], order: str, period: Column, value: str, into: str) -> DataFrame:
    """Running sum of ``value`` by ``order`` within each group, which may be of any length.

    Each ``period`` of a group (a month, say) is summed up on its own; only the
    totals of whole periods are then carried from one to the next.  ``events``
    has one row per group and ``order``, and no NULL among these columns.
    """
    keyed = events.withColumn("_period", period)
    inside = Window.partitionBy(*by, "_period").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = keyed.groupBy(*by, "_period").agg(F.sum(value).alias("_total")).select(
        *by, "_period", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    return (keyed.withColumn(into, F.sum(value).over(inside)).join(carried, [*by, "_period"])
            .withColumn(into, F.col(into) + F.col("_carried")).drop("_period", "_carried"))
