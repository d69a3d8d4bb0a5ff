"""Similarity join of documents on the Jaccard similarity of their word n-grams, exact at any size.

Documents with equal n-gram sets are one node. Two sets as similar as asked
differ in at most ``d`` n-grams, ``d`` following from their sizes. The n-grams
are therefore dealt by hash into more than ``d`` parts, so that similar sets
agree in whole parts, and only sets that share a part are compared (sizes are
cut into classes, each with its own number of parts). A part holds several
n-grams, so a passage that a third of all documents quote does not bring them
together; the parts with the fewest n-grams, which could, are spare and unused.

All sets that share a part meet at the first of them, their hub. First every set
is compared with the hub it shares most parts with, and with the others there:
that joins nearly all copies, and each set moves once. Only hubs whose sets are
not all joined by then are looked at again, and there only the sets outside the
largest joined group are compared with all others.

To compare, the document by n-gram incidence matrix of a bounded block of sets is
multiplied with its own transpose, which gives the overlaps of all its pairs at
once; pairs below the bound that follows from their sizes are dropped, and of the
rest each block returns one link per document, not all pairs. Groups of any size
are spread over many tasks that way and nothing is capped.

A text with fewer than ``n`` words has one n-gram, the whole sequence; a null or
empty one has none and is linked with nothing. Sets are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.words import SPACED, Words, mixed, text_blocks, window_hashes
from cardlake.operators.components import connected_components
from cardlake.session import checkpoint_root, short_lived_shuffles

#: N-grams and documents of a block of the incidence matrix.
BLOCK_GRAMS, BLOCK_DOCS = 1 << 18, 1024
#: Bits of the broadcast filter for sets that are to be compared.
MARKS = 1 << 26
#: Columns with at least this many documents are multiplied as a dense matrix.
_DENSE = 16


def _gram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, data, offsets in text_blocks(column):
        words = Words(data, offsets, SPACED)
        grams = window_hashes(words.hashes, n)
        for a, b in zip(words.first, words.first[1:]):
            found = np.sort(grams[a : b - n + 1] if b - a >= n else window_hashes(words.hashes[a:b], max(1, int(b - a))))
            yield found[np.append(True, found[1:] != found[:-1])[: len(found)]]


def _identity(grams: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    return int(mixed(np.array([mixed(grams).sum() + np.uint64(len(grams))]))[0].view(np.int64))


@lru_cache(maxsize=None)
def _classes(percent: int) -> list[tuple[int, int]]:
    """``(first size, most differing n-grams)`` of the size classes; similar sets are at most one class apart."""
    classes, size = [], 1
    while size < 1 << 40:
        following = size + max(1, size * 105 // percent - size)
        classes.append((size, 2 * (following - 1) * (100 - percent) // (100 + percent)))
        size = following
    return classes


def _part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts by which a set meets the sets similar to it."""
    classes = _classes(percent)
    own = int(np.searchsorted([c[0] for c in classes], len(grams), side="right")) - 1
    sums = np.append(np.uint64(0), np.cumsum(mixed(grams ^ np.uint64(0x5851F42D4C957F2D))))
    keys = []
    for number in (own, own + 1):
        first, differing = classes[number]
        # Equal sets are one node already; larger partners reach into the next class only.
        if differing == 0 or first * percent > len(grams) * 100:
            continue
        spare = differing // 4
        parts = differing + 1 + spare
        at = np.searchsorted((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        # If all but `differing` parts are equal, one of them is spare on neither side.
        used = np.sort(np.argsort(np.diff(at), kind="stable")[spare:])
        content = sums[at[used + 1]] - sums[at[used]]
        keys.append(mixed(mixed(content) + (used + (number << 32)).astype(np.uint64)))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """N-grams shared by every pair of sets: the incidence matrix times its transpose."""
    n = len(sets)
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    column = np.cumsum(np.append(False, grams[1:] != grams[:-1]))
    height = np.bincount(column)
    shared = np.zeros((n, n), dtype=np.float32)
    few = height[column] < _DENSE
    c, o = column[few], owner[few]
    for step in range(1, min(_DENSE, len(c))):
        same = c[step:] == c[:-step]
        if not same.any():
            break
        np.add.at(shared, (o[:-step][same], o[step:][same]), 1)
    shared += shared.T
    c, o = column[~few], owner[~few]
    if len(c):
        c = np.cumsum(np.append(False, c[1:] != c[:-1]))
        for start in range(0, int(c[-1]) + 1, 2048):
            a, b = np.searchsorted(c, [start, start + 2048])
            incidence = np.zeros((n, 2048), dtype=np.float32)
            incidence[o[a:b], c[a:b] - start] = 1
            shared += incidence @ incidence.T
    return shared


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index that links lead to, itself included."""
    size = np.array([len(s) for s in sets])
    linked = np.empty((len(sets), len(sets)), dtype=bool)
    for row, shared in enumerate(_overlaps(sets)):
        linked[row] = (100 + percent) * shared.astype(np.int64) >= percent * (size[row] + size)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets), dtype=np.int32)
    while True:
        new = np.where(linked, label[None, :], np.int32(len(sets))).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with ``n_grams``, ``set_id`` and ``group_id``.

    Two documents are linked when their n-gram sets' Jaccard similarity is at
    least ``percent`` (80 to 99) in a hundred; documents that links join, directly or over
    others, share ``group_id``. Documents with equal sets share ``set_id``. Both
    are null for a document without n-grams.
    """
    if not 80 <= percent < 100:
        raise ValueError("percent must be from 80 to 99")
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([source.schema["id"]])
    for field in T.StructType.fromDDL("n_grams bigint, set_id bigint"):
        schema.add(field)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(grams), _identity(grams) if len(grams) else None) for grams in _gram_sets(batch.column("text"), n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([size for size, _ in found], pa.int64()),
                 pa.array([name for _, name in found], pa.int64())], names=schema.names)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within a task are sent once
        for batch in batches:
            for grams in _gram_sets(batch.column("text"), n):
                name = _identity(grams) if len(grams) else None
                if name is not None and name not in seen:
                    seen.add(name)
                    keys = _part_keys(grams, percent)
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.repeat(pa.scalar(name, pa.int64()), len(keys))], names=["key", "set_id"])

    # The texts are read again for their parts and n-grams, which take more room than the texts and so are not kept.
    with short_lived_shuffles(docs.sparkSession):
        rows = source.mapInArrow(read, schema).checkpoint()
        texts = source.select("text")
        met = _meetings(texts.mapInArrow(parts, "key bigint, set_id bigint")).checkpoint()
        ids = met.select(F.explode(F.array("set_id", "hub")).alias("set_id")).distinct()
        sizes = rows.where("set_id is not null").groupBy("set_id").agg(F.first("n_grams").alias("n_grams")).join(ids, "set_id").checkpoint()
        nodes = sizes.select(F.col("set_id").alias("id"))

        links = _compare(texts, _first_places(met, sizes).checkpoint(), n, percent).checkpoint()
        joined = connected_components(nodes, links).select(F.col("id").alias("set_id"), "component")
        rest = _open_places(met, sizes.join(joined, "set_id").checkpoint()).checkpoint()
        links = links.unionByName(_compare(texts, rest, n, percent)).checkpoint()
        groups = connected_components(nodes, links).select(F.col("id").alias("set_id"), F.col("component").alias("group_id")).checkpoint()
    return rows.join(groups, "set_id", "left").select(
        F.col("id").alias(id_col), "n_grams", "set_id", F.coalesce("group_id", "set_id").alias("group_id"))


def _meetings(parts: DataFrame) -> DataFrame:
    """``set_id, hub, parts``: how many parts (``key``) a set shares with each hub, the first set that has the part."""
    before = Window.partitionBy("key").orderBy("set_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.withColumn("hub", F.min("set_id").over(before)).where(F.col("set_id") != F.col("hub")) \
        .groupBy("set_id", "hub").agg(F.count(F.lit(1)).alias("parts"))


def _blocks(grams: Column, sets: Column) -> Column:
    """Blocks that so many n-grams and sets are cut into."""
    return F.greatest(F.ceil(grams / BLOCK_GRAMS), F.ceil(sets / BLOCK_DOCS)).cast("int")


def _dealt(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), blocks).cast("int")


def _first_places(met: DataFrame, sizes: DataFrame) -> DataFrame:
    """``set_id, hub, a, b``: each set in one block of the hub it shares most parts with, the hub in all its blocks."""
    nearest = met.groupBy("set_id").agg(F.max_by("hub", F.struct("parts", "hub")).alias("hub")).join(sizes, "set_id").checkpoint()
    hubs = nearest.groupBy("hub").agg(_blocks(F.sum("n_grams"), F.count(F.lit(1))).alias("blocks")).checkpoint()
    places = nearest.join(hubs, "hub").select("set_id", "hub", _dealt(F.col("blocks")).alias("a")).unionByName(
        hubs.select(F.col("hub").alias("set_id"), "hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("a")))
    return places.withColumn("b", F.col("a"))


def _open_places(met: DataFrame, joined: DataFrame) -> DataFrame:
    """``set_id, hub, a, b``: pairs of blocks to compare at hubs whose sets are not all ``joined`` (``set_id, n_grams, component``).

    The largest component of a hub fills blocks of its own, which are not compared with each other.
    """
    members = met.select("set_id", "hub").unionByName(met.select(F.col("hub").alias("set_id"), "hub").distinct()).join(joined, "set_id")
    sides = members.groupBy("hub", "component").agg(F.sum("n_grams").alias("grams"), F.count(F.lit(1)).alias("sets"))
    top, all_grams, all_sets = F.max(F.struct("grams", "sets", "component")), F.sum("grams"), F.sum("sets")
    hubs = sides.groupBy("hub").agg(top.alias("top"), all_grams.alias("grams"), all_sets.alias("sets"), F.count(F.lit(1)).alias("sides")).where("sides > 1")
    one = _blocks(F.col("grams"), F.col("sets")) == 1
    hubs = hubs.select(
        "hub", F.when(~one, F.col("top.component")).alias("largest"),
        F.when(one, 1).otherwise(_blocks(F.col("grams") - F.col("top.grams"), F.col("sets") - F.col("top.sets"))).alias("lesser"),
        F.when(one, 0).otherwise(_blocks(F.col("top.grams"), F.col("top.sets"))).alias("greater")).checkpoint()
    in_largest = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
    own = F.when(in_largest, F.col("lesser") + _dealt(F.col("greater"))).otherwise(_dealt(F.col("lesser")))
    others = F.when(in_largest, F.col("lesser")).otherwise(F.col("lesser") + F.col("greater"))
    return members.join(hubs, "hub").select("set_id", "hub", own.alias("own"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other")) \
        .select("set_id", "hub", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))


def _marked(ids: DataFrame) -> np.ndarray:
    """``MARKS`` bits, set at the places that the ids ``set_id`` are hashed to."""
    place = F.pmod(F.col("set_id"), F.lit(MARKS)) + 1
    found = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros(MARKS // 8, np.uint8)
    for r in found.collect():
        bits = np.frombuffer(r["bits"], np.uint8)
        marks[(r["bucket"] - 1) * len(bits) :][: len(bits)] = bits
    return marks


def _compare(texts: DataFrame, places: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``src, dst`` that join all similar sets which share a place ``hub, a, b``."""
    # Sets without a place stay where they are, but for a few that share a mark; the join drops those.
    sent = texts.sparkSession.sparkContext.broadcast(_marked(places))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = sent.value, set()
        for batch in batches:
            names, found = [], []
            for grams in _gram_sets(batch.column("text"), n):
                name = _identity(grams) if len(grams) else None
                if name is not None and name not in seen and marks[name % MARKS >> 3] >> (name % MARKS & 7) & 1:
                    seen.add(name)
                    names.append(name)
                    found.append(grams.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(found, pa.binary())], names=["set_id", "grams"])

    chosen = places.groupBy("set_id").agg(F.collect_list(F.struct("hub", "a", "b")).alias("places"))
    spread = texts.mapInArrow(sets, "set_id bigint, grams binary").join(chosen, "set_id").dropDuplicates(["set_id"]) \
        .select("set_id", "grams", F.inline("places"))

    def multiply(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        label = _links([np.frombuffer(g.as_py(), np.uint64) for g in table.column("grams")], percent)
        moved = label != np.arange(len(ids))
        return pa.table({"src": ids[moved], "dst": ids[label[moved]]})

    return spread.groupBy("hub", "a", "b").applyInArrow(multiply, "src bigint, dst bigint").distinct()
