"""Hard negatives of anchor vectors: rows of other labels that score nearly as high as a positive.

The score is the exact inner product on a grid of whole numbers. Every vector is
cut into segments, and each segment's mean and deviation are stored with the row.
For one segment of ``m`` entries the products' sum lies within
``m · (mean·mean ± deviation·deviation)``, so the sums over all segments bound the
score from both sides. Rows whose bounds miss every window of the anchors at hand are passed
over; the others are bounded again by shorter segments, and what is left is scored exactly.

Anchors are taken in blocks of bounded size: each block is sent to all tasks, every task keeps
the best few rows of its part for each anchor, and these lists are merged by anchor. So the
rows never move, no pairs are written, and the work is that of each anchor against all rows.

Rows without an id or label, or whose vector is null, empty, has a null or non-finite entry, or is
of another length than most, take no part. Equal scores are ordered by id, repeated rows
count each, and an anchor is never its own positive. Scores are exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.whitening import matrix, on_grid
from cardlake.session import scratch_dir

#: Entries of a segment, from the first bound to the last.
SEGMENTS = (16, 4)
#: Anchors sent to the tasks at once.
ANCHORS_AT_ONCE = 8192
#: Rows and anchors compared at once.
_ROWS, _ANCHORS = 1024, 512


def segment_summary(x: np.ndarray, size: int) -> np.ndarray:
    """Mean and deviation of each vector's segments, times the root of their length: first all means, then all deviations."""
    cuts = np.arange(0, x.shape[1], size)
    length = np.diff(np.append(cuts, x.shape[1]))
    mean = np.add.reduceat(x, cuts, axis=1) / length
    square = np.add.reduceat((x - np.repeat(mean, length, axis=1)) ** 2, cuts, axis=1)
    return np.concatenate([mean * np.sqrt(length), np.sqrt(square)], axis=1)


def score_bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of vectors with these summaries, for all pairs, with room for rounding."""
    half = a.shape[1] // 2
    middle, spread = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
    room = 1e-9 * (np.abs(middle) + spread) + 1e-6
    return middle - spread - room, middle + spread + room


def indexed(rows: DataFrame) -> DataFrame:
    """Rows ``id, label, x`` with the summaries of all segments as arrays ``s16``, ``s4`` and so on."""
    names = [f"s{size}" for size in SEGMENTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("x")).astype(float)
                found = [pa.array(list(segment_summary(x, size)), pa.list_(pa.float64())) for size in SEGMENTS]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *names])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + "".join(f", {n} array<double>" for n in names)
    return rows.mapInArrow(run, kinds)


class Best:
    """The best rows of each anchor within each of its score windows, by falling score, then by id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.score = np.full((*low.shape, keep), -np.inf)
        self.id = np.full((*low.shape, keep), np.iinfo(np.int64).max)

    def least(self, part: slice) -> np.ndarray:
        """The lowest score that can still enter one of an anchor's lists."""
        return np.maximum(self.low[part], self.score[part, :, -1]).min(axis=1)

    def add(self, part: slice, score: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer every allowed pair of anchors (``part``) and rows (``ids``)."""
        for w in range(self.low.shape[1]):
            last, last_id = self.score[part, w, -1][:, None], self.id[part, w, -1][:, None]
            fits = allowed & (score >= self.low[part, w][:, None]) & (score <= self.high[part, w][:, None])
            anchor, row = np.nonzero(fits & ((score > last) | ((score == last) & (ids[None, :] < last_id))))
            changed = np.unique(anchor)
            if not len(changed):
                continue
            at = np.arange(part.start, part.stop)[changed]
            who = np.concatenate([np.repeat(changed, self.keep), anchor])
            scores = np.concatenate([self.score[at, w].ravel(), score[anchor, row]])
            names = np.concatenate([self.id[at, w].ravel(), ids[row]])
            order = np.lexsort((names, -scores, who))
            first = np.searchsorted(who[order], changed)
            best = order[first[:, None] + np.arange(self.keep)]
            self.score[at, w], self.id[at, w] = scores[best], names[best]


def _search(index: DataFrame, anchors: list, low: np.ndarray, high: np.ndarray, keep: int, same_label: bool) -> DataFrame:
    """The best ``keep`` rows of equal or of other labels in every window of these anchors."""
    spark = index.sparkSession
    x = np.array([a["x"] for a in anchors], float)
    sent = spark.sparkContext.broadcast((x, np.array([a["id"] for a in anchors]), np.array([a["label"] for a in anchors]), low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, names, labels, low, high = sent.value  # whole numbers as doubles: their products add up exactly
        best = Best(low, high, keep)
        summaries = [segment_summary(x, size) for size in SEGMENTS]
        top = high.max(axis=1)
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                piece = batch.slice(first, _ROWS)
                ids, kinds = (piece.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                stored = [matrix(piece.column(f"s{size}")) for size in SEGMENTS]
                rows = matrix(piece.column("x")).astype(float)
                for start in range(0, len(x), _ANCHORS):
                    part = slice(start, min(start + _ANCHORS, len(x)))
                    left = np.arange(len(ids))
                    allowed = (labels[part][:, None] == kinds[None, :]) == same_label
                    if same_label:
                        allowed &= names[part][:, None] != ids[None, :]
                    for ours, theirs in zip(summaries, stored):
                        lowest, highest = score_bounds(ours[part], theirs[left])
                        allowed &= (highest >= best.least(part)[:, None]) & (lowest <= top[part][:, None])
                        some = allowed.any(axis=0)
                        left, allowed = left[some], allowed[:, some]
                    if len(left):
                        best.add(part, x[part] @ rows[left].T, allowed, ids[left])
        anchor, window, place = np.nonzero(best.score > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int32()), pa.array(window, pa.int32()), pa.array(best.id[anchor, window, place]),
             pa.array(best.score[anchor, window, place].astype(np.int64))], names=["anchor", "window", "id", "score"])

    found = index.mapInArrow(run, "anchor int, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best of other labels in a window below it.

    A negative scores from ``least_percent`` to ``most_percent`` of the positive. ``rank`` counts from 1 for each
    anchor and positive; all scores are inner products on the grid of ``whitening.on_grid``.
    """
    spark = table.sparkSession
    path = scratch_dir(spark, "negatives")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), on_grid(F.col(vector_col)).alias("x"),
                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where("id is not null and label is not null and x is not null")
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    indexed(rows.where(F.size("x") == (length["size"] if length else 0))).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    anchors = index.where("is_anchor").select("id", "label", "x")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks)))).write.partitionBy("block").parquet(f"{path}/anchors")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for block in range(blocks):
        chosen = spark.read.parquet(f"{path}/anchors").where(F.col("block") == block).collect()
        if not chosen:
            continue
        wide = np.full((len(chosen), 1), np.inf)
        near = _search(index, chosen, -wide, wide, positives, same_label=True).collect()
        low, high = np.full((len(chosen), positives), np.inf), np.full((len(chosen), positives), -np.inf)
        for r in near:
            low[r["anchor"], r["rank"] - 1] = -(-least_percent * r["score"] // 100)
            high[r["anchor"], r["rank"] - 1] = most_percent * r["score"] // 100
        told = spark.createDataFrame([(r["anchor"], r["rank"] - 1, chosen[r["anchor"]]["id"], r["id"], r["score"]) for r in near],
                                     "anchor int, window int, anchor_id long, positive_id long, positive_score long")
        found = _search(index, chosen, low, high, negatives, same_label=False).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        found.join(F.broadcast(told), ["anchor", "window"]).select(*[f.split()[0] for f in result.split(", ")]).write.parquet(f"{path}/found/block={block}")
    return spark.read.schema(result).parquet(f"{path}/found/*") if blocks else spark.createDataFrame([], result)
