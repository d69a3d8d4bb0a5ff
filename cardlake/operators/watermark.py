"""High-water-mark extraction over a sequence of daily loads.

A nightly load takes from day ``d`` only the rows whose stamp is strictly
greater than the largest stamp taken on earlier days. Because the stamp of
every taken row exceeds all earlier ones, the mark before day ``d`` is simply
the running maximum of the per-day maxima of the days before it. That turns a
sequential loop over days into one partial aggregation (one row per day) plus
a window over the tiny per-day table, broadcast back to the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changed_after(watermark: dt.datetime | None, update: str = "update_dt", create: str = "create_dt") -> Column:
    """Rows stamped later than ``watermark``, or stamped at all if there is none.

    Written without a function around the stamps, so that a Parquet scan or a database filters by it.
    """
    if watermark is None:
        return F.col(update).isNotNull() | F.col(create).isNotNull()
    mark = F.lit(watermark).cast("timestamp_ntz")
    return (F.col(update) > mark) | (F.col(update).isNull() & (F.col(create) > mark))


def daily_marks(df: DataFrame, day_col: str, value: Column) -> DataFrame:
    """One row per day: ``watermark`` before the day and ``mark_after`` the day.

    The result has one row per distinct day, so its size is bounded by the
    calendar, not by the data.
    """
    per_day = df.groupBy(day_col).agg(F.max(value).alias("_day_max"))
    before = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        day_col,
        F.max("_day_max").over(before).alias("watermark"),
        F.max("_day_max").over(upto).alias("mark_after"),
    )


def take_newer(df: DataFrame, day_col: str, value: Column) -> DataFrame:
    """Rows whose ``value`` is strictly above the mark of earlier days.

    On the first day there is no mark and every row with a non-null value is
    taken. Adds the column ``watermark`` (the mark the row was tested against).
    """
    marks = daily_marks(df, day_col, value).select(day_col, "watermark")
    joined = df.join(F.broadcast(marks), day_col, "left")
    keep = value.isNotNull() & (F.col("watermark").isNull() | (value > F.col("watermark")))
    return joined.where(keep)


def flag_newer(df: DataFrame, day_col: str, value: Column, flag: str = "taken") -> DataFrame:
    """All rows, with a boolean column telling whether the load takes the row."""
    marks = daily_marks(df, day_col, value).select(day_col, "watermark")
    joined = df.join(F.broadcast(marks), day_col, "left")
    keep = value.isNotNull() & (F.col("watermark").isNull() | (value > F.col("watermark")))
    return joined.withColumn(flag, F.coalesce(keep, F.lit(False)))
