"""Pack documents into fixed-length token sequences by cutting-stock column generation.

Every document is tokenized once and cut into full sequences and a remainder.
The remainders' lengths make a histogram of at most ``CLASSES`` classes, which
is all that reaches the driver. There a linear program over packing patterns is
solved by column generation: a knapsack over the program's prices finds the
pattern worth adding, until none is. Patterns are used as often as their
rounded-down solution says; the few pieces left over fill further sequences as
exactly as they can. The patterns then go back as ranges of ranks, and each
piece finds its sequence from its rank among the pieces of its class.

Ranks are counted in buckets, so a length that a third of all documents share is
spread over many tasks. A null text is empty and has the end token only. Rows
with equal ids are packed separately.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.tokens import encoder
from cardlake.session import checkpoint_root

#: Length classes; pieces count as rounded up to the next ``sequence length / CLASSES``.
CLASSES = 256
#: Column generation stops when no solution can be better by more than this share.
TOLERANCE = 3e-3
#: Token ids handed on at once.
IDS_AT_ONCE = 1 << 19
#: Pieces that one task ranks.
BUCKET_ROWS = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids, ``end_id`` last, into pieces of ``length`` and a shorter rest.

    Columns: the id, ``start``, ``length``, ``ids_crc32`` (over little-endian
    32-bit ids), ``doc_tokens`` and, if asked for, the ``ids`` themselves.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = T.StructType([source.schema[id_col]])
    for field in T.StructType.fromDDL("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
                                      + ", ids array<int>" * with_ids):
        schema.add(field)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = [], []

            def flush() -> pa.RecordBatch:
                owner, *numbers = (np.array(x, np.int64) for x in zip(*rows))
                lists = [pa.array(ids, pa.list_(pa.int32()))] * with_ids
                return pa.RecordBatch.from_arrays([batch.column(id_col).take(pa.array(owner)), *map(pa.array, numbers), *lists], names=schema.names)

            held = 0
            for row, found in enumerate(encoder(tokenizer).encode(batch.column("_text"))):
                found = np.append(found, end_id).astype("<u4")
                for a in range(0, len(found), length):
                    piece = found[a : a + length]
                    rows.append((row, a, len(piece), zlib.crc32(piece.tobytes()), len(found)))
                    if with_ids:
                        ids.append(piece.astype(np.int32))
                        held += len(piece)
                if held >= IDS_AT_ONCE:
                    yield flush()
                    rows, ids, held = [], [], 0
            if rows:
                yield flush()

    return source.mapInArrow(cut, schema)


def _knapsack(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The dearest pattern of ``room`` units; every piece may be taken any number of times."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(sizes, space, side="right")  # sizes ascend
        worth = best[space - sizes[:fits]] + prices[:fits]
        best[space], choice[space] = best[space - 1], -1
        if fits and worth.max() > best[space] + 1e-12:
            choice[space] = k = int(worth.argmax())
            best[space] = worth[k]
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            pattern[choice[space]] += 1
            space -= sizes[choice[space]]
    return best[room], pattern


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, for the fewest sequences if parts of one counted."""
    patterns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        worth, column = _knapsack(prices, sizes, room)
        if worth <= 1 + tolerance:  # use.sum() / worth is a lower bound of the optimum
            return patterns, use
        step = inverse @ column
        ratio = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        use = np.maximum(use - ratio[out] * step, 0)
        use[out] = ratio[out]
        patterns[:, out] = column
        inverse[out] /= step[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(step[others], inverse[out])


def _fullest(left: Counter, room: int) -> Counter:
    """A choice of the pieces left, the longest one among them, that fills ``room`` best."""
    first = max(left)
    reachable, steps = 1, []
    for size in sorted(left, reverse=True):
        for _ in range(min(left[size] - (size == first), (room - first) // size)):
            steps.append((size, reachable))
            reachable |= reachable << size
    total = (reachable & ((1 << (room - first + 1)) - 1)).bit_length() - 1
    chosen = Counter([first])
    for size, before in reversed(steps):
        if not before >> total & 1:
            chosen[size] += 1
            total -= size
    return chosen


def packing_plan(histogram: dict[int, int], room: int = CLASSES) -> list[tuple[int, dict[int, int]]]:
    """``(sequences, pieces of each size in one)`` that together hold the histogram exactly."""
    plan = [(histogram[room], {room: 1})] if histogram.get(room) else []
    left = Counter({s: n for s, n in histogram.items() if n and s != room})
    if left:
        sizes = np.array(sorted(left))
        patterns, use = fractional_patterns(sizes, np.array([left[s] for s in sizes], dtype=float), room)
        for column, times in zip(patterns.T, np.floor(use + 1e-6).astype(int)):
            pattern = {int(s): int(k) for s, k in zip(sizes, column) if k}
            times = min([times, *(left[s] // k for s, k in pattern.items())])
            if times > 0:
                plan.append((int(times), pattern))
                left -= Counter({s: k * int(times) for s, k in pattern.items()})
    while left:
        pattern = _fullest(left, room)
        plan.append((1, dict(pattern)))
        left -= pattern
    return plan


def pack(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; read more than once, so store them first.

    No sequence holds more than ``length`` tokens. Pieces must not be longer.
    """
    unit = -(-length // CLASSES)
    sized = pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("int"))
    histogram = {r["_class"]: r["count"] for r in sized.groupBy("_class").count().collect()}
    slots, ranked, next_id = [], Counter(), 0
    for times, pattern in packing_plan(histogram, -(-length // unit)):
        for size, each in pattern.items():
            slots.append((size, ranked[size], ranked[size] + times * each, each, next_id))
            ranked[size] += times * each
        next_id += times
    spark = pieces.sparkSession
    # At most a few rows for each pair of classes, whatever the number of pieces.
    slots = F.broadcast(spark.createDataFrame(slots, "_class int, _from bigint, _to bigint, _each int, _first bigint"))

    # Rank within the class: the rows of earlier buckets, then the place in the bucket.
    buckets = 16 + sum(histogram.values()) // BUCKET_ROWS
    order = [F.col(c) for c in pieces.columns if c in ("start", "length", "ids_crc32")] + [F.col(pieces.columns[0])]
    sized = sized.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = sized.groupBy("_class", "_bucket").count().withColumn(
        "_before", F.sum("count").over(Window.partitionBy("_class").orderBy("_bucket")) - F.col("count")).drop("count")
    place = F.row_number().over(Window.partitionBy("_class", "_bucket").orderBy(*order))
    found = (sized.withColumn("_place", place).join(before, ["_class", "_bucket"])
             .withColumn("_rank", F.col("_before") + F.col("_place") - 1).join(slots, "_class")
             .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
             .withColumn("sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank", "_class").rowsBetween(
        Window.unboundedPreceding, -1)
    return found.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))) \
        .select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack ``docs``; the pieces are kept in the shared checkpoint folder meanwhile."""
    checkpoint_root(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer, length, end_id, with_ids, id_col, text_col).checkpoint(), length)
