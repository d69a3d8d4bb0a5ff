"""Neighbours of each row in its group's order, without putting a hot group in one task.

``lead``/``lag`` over ``Window.partitionBy(card)`` sends every row of a card
to one task; a single busy card can carry a large share of all rows. We split
each group's sequence into buckets (for example its days), compute the
neighbours inside every bucket, and repair only the rows at bucket edges. For
neighbours up to ``n`` rows away, the edges are the first ``n`` and the last ``n`` rows
of each bucket: in their own order they follow each other as in the whole sequence wherever a
neighbour lies in another bucket, also across short buckets, all of whose rows are edges. A hot
group contributes at most ``2n`` edge rows per bucket to the second window.

Edge rows are shuffled twice, so a bucket should hold many rows of an ordinary group. Groups
that hold no more than a day or so of a card need no buckets, and one window does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_name(side: str, n: int, column: str) -> str:
    """``next_x`` and ``prev_x`` for the adjacent rows, ``next2_x``, ``prev3_x`` and so on further away."""
    return f"{side}{n if n > 1 else ''}_{column}"


def with_neighbours(df: DataFrame, by: list[str], order: list[Column], bucket: Column | None,
                    ahead: Mapping[int, Sequence[str]] | None = None,
                    back: Mapping[int, Sequence[str]] | None = None) -> DataFrame:
    """Add columns of the rows ``n`` places after (``ahead[n]``) and before (``back[n]``) each row.

    ``bucket`` must not decrease along ``order`` within a group (a day or week
    of the ordering time); None keeps each group in one task. Rows that ``order`` leaves tied are put in the order of a hash over
    all their columns, so every task sees the same sequence. Rows with a null in any
    ``by`` column form no group and get null neighbours.
    """
    wanted = [("next", n, c) for n, columns in (ahead or {}).items() for c in columns]
    wanted += [("prev", n, c) for n, columns in (back or {}).items() for c in columns]
    if not wanted:
        return df
    reach = max(n for _, n, _ in wanted)
    names = [neighbour_name(*w) for w in wanted]
    keyed = F.lit(True)
    for c in by:
        keyed = keyed & F.col(c).isNotNull()
    whole_row = F.xxhash64(*df.columns)
    # rows without a group are dealt out by their content
    rows = df.withColumn("_loose", F.when(~keyed, whole_row))

    def neighbours(w: Window) -> list[Column]:
        return [F.when(keyed, (F.lead if side == "next" else F.lag)(c, n).over(w)) for side, n, c in wanted]

    if bucket is None:
        group = Window.partitionBy(*by, "_loose").orderBy(*order, whole_row)
        return rows.select("*", *[c.alias(name) for name, c in zip(names, neighbours(group))]).drop("_loose")
    rows = rows.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*by, "_loose", "_bucket").orderBy(*order, whole_row)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("_rn"),
        F.count(F.lit(1)).over(whole_bucket).alias("_n"),
        *[c.alias(name) for name, c in zip(names, neighbours(in_bucket))],
    )
    is_edge = keyed & ((F.col("_rn") <= reach) | (F.col("_rn") > F.col("_n") - reach))
    inner = ranked.where(~is_edge)
    across = Window.partitionBy(*by).orderBy("_bucket", "_rn")
    edges = ranked.where(is_edge).select("*", *[c.alias("_x_" + name) for name, c in zip(names, neighbours(across))])
    # a value comes from another bucket where fewer than n rows lie between the row and the bucket's end
    edges = edges.withColumns({
        name: F.when(F.col("_rn") > F.col("_n") - n if side == "next" else F.col("_rn") <= n, F.col("_x_" + name)).otherwise(F.col(name))
        for name, (side, n, _) in zip(names, wanted)}).drop(*["_x_" + name for name in names])
    return inner.unionByName(edges).drop("_rn", "_n", "_bucket", "_loose")
