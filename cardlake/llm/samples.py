"""Bounded random samples of labelled rows, for training on the driver or on few rows.

The share to take is worked out from a count, so every task sends its share of the sample
and no more, however many tasks there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def sample_rows(rows: DataFrame, limit: int, seed: int = 1) -> DataFrame:
    """About ``limit`` rows, each as likely as any other; all where there are fewer."""
    return rows.sample(min(1.0, limit / max(1, rows.count())), seed=seed)


def sample_per_label(rows: DataFrame, label_col: str, limit: int, seed: int = 1) -> DataFrame:
    """About ``limit`` rows, as many of each label as there are, so that rare labels are learned too.

    Rows without a label are left out.
    """
    counts = {r[label_col]: r["count"] for r in rows.where(rows[label_col].isNotNull()).groupBy(label_col).count().collect()}
    left, shares = limit, {}
    for k, (label, n) in enumerate(sorted(counts.items(), key=lambda x: (x[1], str(x[0])))):
        taken = min(n, left / (len(counts) - k))
        shares[label], left = taken / n, left - taken
    return rows.sampleBy(label_col, shares, seed=seed) if shares else rows.limit(0)
