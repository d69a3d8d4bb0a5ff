"""Point-in-time lookups of history versions.

A transaction is matched with the version of a key in effect at its time, as
the history stood after a given nightly run, by an equi-join on the key plus
range conditions on time and run (see ``scd2.asof_intervals``). The card to
account to client chain is resolved on the dimension side first: the
intersection of the three version timelines is itself a timeline keyed by
card, so the large fact table is joined once instead of three times. Every
key's spans cover all (time, run) points (see ``scd2.asof_intervals``), so an
intersection never loses a piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlap(a_from: Column, a_to: Column, b_from: Column, b_to: Column) -> Column:
    """Two half-open ranges overlap; null bounds are unbounded."""
    return ((a_from.isNull() | b_to.isNull() | (a_from < b_to))
            & (b_from.isNull() | a_to.isNull() | (b_from < a_to)))


def lower(a: Column, b: Column) -> Column:
    """Intersection lower bound; null is minus infinity."""
    return F.greatest(a, b)


def upper(a: Column, b: Column) -> Column:
    """Intersection upper bound; null is plus infinity."""
    return F.least(a, b)


def in_range(x: Column, lo: Column, hi: Column) -> Column:
    return (lo.isNull() | (x >= lo)) & (hi.isNull() | (x < hi))


def intersect_timelines(left: DataFrame, right: DataFrame, left_ref: str, right_key: str,
                        right_cols: dict[str, str]) -> DataFrame:
    """Left-join ``right``'s timeline to ``left``'s through ``left_ref = right_key``.

    Both sides carry ``iv_from/iv_to`` (time) and ``d_lo/d_hi`` (runs).
    Every piece of ``left`` is split at ``right``'s boundaries; a piece whose
    reference has no versions at all keeps null right-hand columns.
    """
    r = right.select(
        F.col(right_key).alias("_rk"),
        *[F.col(src).alias(dst) for src, dst in right_cols.items()],
        F.col("iv_from").alias("_rvf"), F.col("iv_to").alias("_rvt"),
        F.col("d_lo").alias("_rdl"), F.col("d_hi").alias("_rdh"),
    )
    cond = ((F.col(left_ref) == F.col("_rk"))
            & overlap(F.col("iv_from"), F.col("iv_to"), F.col("_rvf"), F.col("_rvt"))
            & overlap(F.col("d_lo"), F.col("d_hi"), F.col("_rdl"), F.col("_rdh")))
    j = left.join(r, cond, "left")
    matched = F.col("_rk").isNotNull()
    return j.withColumns({
        "iv_from": F.when(matched, lower(F.col("iv_from"), F.col("_rvf"))).otherwise(F.col("iv_from")),
        "iv_to": F.when(matched, upper(F.col("iv_to"), F.col("_rvt"))).otherwise(F.col("iv_to")),
        "d_lo": F.when(matched, lower(F.col("d_lo"), F.col("_rdl"))).otherwise(F.col("d_lo")),
        "d_hi": F.when(matched, upper(F.col("d_hi"), F.col("_rdh"))).otherwise(F.col("d_hi")),
    }).drop("_rk", "_rvf", "_rvt", "_rdl", "_rdh")


def asof_join(facts: DataFrame, timeline: DataFrame, fact_key: Column, key: str,
              time_col: str = "trans_date", run_col: str = "run") -> DataFrame:
    """Left-join each fact row to the timeline piece holding (its time, its run)."""
    t = timeline.withColumnRenamed(key, "_tk")
    cond = ((fact_key == F.col("_tk"))
            & in_range(F.col(time_col), F.col("iv_from"), F.col("iv_to"))
            & in_range(F.col(run_col), F.col("d_lo"), F.col("d_hi")))
    return facts.join(t, cond, "left").drop("_tk", "iv_from", "iv_to", "d_lo", "d_hi")
