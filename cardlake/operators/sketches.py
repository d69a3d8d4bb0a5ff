"""Small-memory summaries computed in one pass over the data.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
task (updated from Arrow batches), and merges the task summaries by adding
counters. Each summary undercounts an item by at most (rows of the task) /
(k + 1), so the merged estimate undercounts by at most N / (k + 1) overall.
With ``k = ceil(1 / error)`` every item at or above ``support * N`` is found,
none below ``(support - error) * N`` is reported, and each estimate is within
``error * N`` of the true count.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(batches, column: str, k: int):
    counters: dict = {}
    total = 0
    for batch in batches:
        values = batch[column].dropna()
        total += len(values)
        for value, count in values.value_counts().items():
            counters[value] = counters.get(value, 0) + int(count)
        if len(counters) > k:
            # merging rule of mergeable summaries: subtract the (k+1)-th largest counter
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {v: c - cut for v, c in counters.items() if c > cut}
    out = pd.DataFrame({"item": list(counters.keys()), "n": list(counters.values()),
                        "is_total": [False] * len(counters)})
    total_row = pd.DataFrame({"item": [None], "n": [total], "is_total": [True]})
    yield pd.concat([out, total_row], ignore_index=True)


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01,
                  error: float = 0.001) -> DataFrame:
    """Items with at least ``support`` of the non-null rows, with estimated counts."""
    k = math.ceil(1.0 / error)
    item_type = df.schema[column].dataType.simpleString()
    summaries = df.select(column).mapInPandas(
        lambda it: _misra_gries(it, column, k), f"item {item_type}, n long, is_total boolean")
    merged = summaries.groupBy("is_total", "item").agg(F.sum("n").alias("n"))
    total = merged.where("is_total").select(F.col("n").alias("total"), F.lit(1).alias("_one"))
    items = merged.where(~F.col("is_total")).withColumn("_one", F.lit(1))
    # the total is a single row, so broadcasting it is bounded
    j = items.join(F.broadcast(total), "_one")
    keep = F.col("n") >= F.lit(support - error) * F.col("total")
    return j.where(keep).select(F.col("item").alias(column), F.col("n").alias("est_count"))


#: Copies of one row that are drawn at once.
COPIES_AT_ONCE = 100_000


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, copies of a row independently of each other.

    Equal rows are counted, and each copy is drawn by a seeded hash of the row
    and the copy's number. The choice doesn't depend on partitioning or task
    order, so reruns and restarts give the same sample.
    """
    scale = 1_000_000
    # dealt out first: counted where they are read, rows that hardly repeat would fill a task's memory
    counted = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    runs = counted.withColumn("_first", F.explode(first))
    numbers = F.sequence("_first", F.least(F.col("_first") + COPIES_AT_ONCE, "_copies") - 1)
    drawn = F.filter(numbers, lambda copy: F.pmod(F.xxhash64(F.lit(seed), *df.columns, copy), F.lit(scale)) < round(fraction * scale))
    return runs.withColumn("_copy", F.explode(drawn)).select(*df.columns)
