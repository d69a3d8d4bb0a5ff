"""Find benchmark passages in training documents with a positional inverted index.

The index is spread over the documents: a row holds the postings of about
a megabyte of text (for every term, the positions where it stands), so building
and searching it never moves a document. It can be stored as a table and
searched again, or searched row by row while it is built. A passage is looked
up from its rarest term in the row: the rarest posting list gives the possible
places, and the other terms' lists, shifted by their offsets in the passage, are
intersected with them one by one.
With ``slop`` a term may stand up to that many words away from its place, which
finds passages with words changed, added or left out around the others.

Benchmark texts go to the tasks in blocks of ``BLOCK_BYTES``; each block is
searched in every index row.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z. A null or empty document has no words and no matches. Rows with equal ids
stay separate rows. Items without words or without an id match nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.words import LETTERED, Words, text_blocks

#: Positions left free between two documents, so that no match reaches from one into the next.
GAP = 128
#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 16 << 20
#: Document text in one row of the index; a longer text has a row of its own.
ROW_BYTES = 1 << 20
#: Possible places looked at in one go.
_PLACES = 1 << 21

_POSTINGS = "terms binary, ends binary, positions binary, first binary, words binary"
_FOUND = {"found_doc": pa.int32(), "found_start": pa.int32(), "found_stop": pa.int32(), "found_item": pa.string()}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional postings of every document, one row per megabyte of text or so.

    ``ids`` are the row's documents, ``words`` their word counts and ``first``
    the positions of their first words; ``positions`` holds the ascending
    positions of each of the sorted ``terms``, up to its entry in ``ends``.
    """
    source = _source(docs, id_col, text_col)
    schema = T.StructType([T.StructField("ids", T.ArrayType(source.schema["id"].dataType))])
    for field in T.StructType.fromDDL(_POSTINGS):
        schema.add(field)
    return source.mapInArrow(_postings, schema)


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text"), ROW_BYTES):
            words = Words(data, offsets, LETTERED)
            counts = words.counts()
            shift = GAP * np.arange(len(counts))
            order = np.argsort(words.hashes, kind="stable")
            ranked = words.hashes[order]
            ends = np.flatnonzero(np.append(ranked[1:] != ranked[:-1], True)[: len(ranked)]) + 1
            place = np.arange(len(order)) + np.repeat(shift, counts)
            ids = batch.column("id").slice(row, len(counts))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
                + [pa.array([x.tobytes()], pa.binary()) for x in (
                    ranked[ends - 1], ends.astype(np.int32), place[order].astype(np.int32),
                    (words.first[:-1] + shift).astype(np.int32), counts.astype(np.int32))],
                names=["ids", "terms", "ends", "positions", "first", "words"])


class _Passages:
    """Windows of one length: their terms and the items they come from."""

    def __init__(self, size: int):
        self.size, self.terms, self.items = size, [], []

    def add(self, hashes: np.ndarray, item: str) -> None:
        windows = np.lib.stride_tricks.sliding_window_view(hashes, self.size)
        self.terms.append(windows)
        self.items += [item] * len(windows)


def _passages(items: list[tuple[str, str]], window: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(size, terms, items)`` of all windows; an item shorter than a window is one window."""
    by_size: dict[int, _Passages] = {}
    for _, data, offsets in text_blocks(pa.array([text for _, text in items], pa.large_string()), 1 << 62):
        words = Words(data, offsets, LETTERED)
        for (item, _), a, b in zip(items, words.first, words.first[1:]):
            if b > a:
                size = min(window, int(b - a))
                by_size.setdefault(size, _Passages(size)).add(words.hashes[a:b], item)
    return [(p.size, np.concatenate(p.terms), np.array(p.items, dtype=object)) for p in by_size.values()]


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, read one partition after the other."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0,
           id_col: str = "item_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with the passages they share with the benchmark.

    One row per document: ``id``, ``n_words``, ``n_hit`` (words inside a match)
    and ``matches``, an array of ``item_id, start, stop`` in words of the
    document, touching matches of an item joined. A match is any ``window``
    consecutive words of an item, or the whole of a shorter one. Items without an
    id are searched too and count as one item, whose ``item_id`` is null.
    """
    find = _finder(benchmark, window, slop, id_col, text_col, block_bytes)
    return index.mapInArrow(find, _result_schema(index.schema["ids"].dataType.elementType))


def index_and_search(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0, doc_id_col: str = "doc_id",
                     id_col: str = "item_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``search`` over an index of ``docs`` that is not kept; ``text_col`` is the text of documents and items.

    Each row of the index is searched where it is built, so a task needs one
    Python worker, not two, and the postings never leave it.
    """
    find = _finder(benchmark, window, slop, id_col, text_col, block_bytes)
    source = _source(docs, doc_id_col, text_col)
    return source.mapInArrow(lambda batches: find(_postings(batches)), _result_schema(source.schema["id"].dataType))


def _result_schema(id_type: T.DataType) -> T.StructType:
    schema = T.StructType([T.StructField("id", id_type)])
    for field in T.StructType.fromDDL(
            "n_words bigint, n_hit bigint, matches array<struct<item_id: string, start: int, stop: int>>"):
        schema.add(field)
    return schema


def _finder(benchmark: DataFrame, window: int, slop: int, id_col: str, text_col: str,
            block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns index rows into documents with their matches, block after block of the benchmark in one Python worker."""
    if window + slop > GAP:
        raise ValueError(f"window and slop may add up to {GAP}")
    sent = [benchmark.sparkSession.sparkContext.broadcast(passages)
            for items in _item_blocks(benchmark, id_col, text_col, block_bytes) if (passages := _passages(items, window))]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _unsearched(batches)
        for block in sent:
            rows = _search(block, slop, rows)
        return _by_document(rows)

    return find


def _unsearched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows with room for what is found in them."""
    for batch in batches:
        for name, kind in _FOUND.items():
            batch = batch.append_column(name, pa.array([[]] * batch.num_rows, pa.list_(kind)))
        yield batch


def _search(sent, slop: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            terms, ends, positions, first = (np.frombuffer(row.column(c)[0].as_py(), dtype) for c, dtype in (
                ("terms", np.uint64), ("ends", np.int32), ("positions", np.int32), ("first", np.int32)))
            starts, stops, items = _matches(terms, ends, positions, sent.value, slop)
            if len(starts):
                inside = np.searchsorted(first, starts, side="right") - 1
                new = {"found_doc": inside, "found_start": starts - first[inside],
                       "found_stop": stops - first[inside], "found_item": items}
                for name, values in new.items():
                    column = row.schema.get_field_index(name)
                    values = row.column(column)[0].as_py() + values.tolist()
                    row = row.set_column(column, row.schema.field(column),
                                         pa.array([values], row.schema.field(column).type))
            yield row


def _matches(terms, ends, positions, passages, slop):
    """Start, stop and item of every match in one index row; adjoining ones of an item are joined."""
    lengths = np.diff(ends, prepend=0)
    # Term number and position in one sorted number: a posting is found by one search.
    keys = (np.repeat(np.arange(len(terms)), lengths) << 32) | positions
    out = []
    for size, wanted, items in passages:
        if not len(terms):
            break
        at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        whole = np.flatnonzero((terms[at] == wanted).all(axis=1))
        at = at[whole]
        rarity = np.argsort(lengths[at], axis=1, kind="stable")
        postings = lengths[at[np.arange(len(at)), rarity[:, 0]]] if len(at) else np.zeros(0, int)
        block = np.cumsum(postings) // _PLACES
        for b in np.unique(block):
            out.append(_intersect(np.flatnonzero(block == b), at, rarity, lengths, ends, positions, keys, slop)
                       + (whole, items))
    if not out:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, object)
    starts = np.concatenate([x[1] for x in out])
    stops = np.concatenate([x[2] for x in out])
    items = np.concatenate([x[4][x[3][x[0]]] for x in out])
    if not len(starts):
        return starts, stops, items
    named = np.array([item is not None for item in items])
    _, number = np.unique(np.where(named, items, "").astype(str), return_inverse=True)
    number = 2 * number + named
    order = np.lexsort((starts, number))
    starts, stops, items, number = starts[order], stops[order], items[order], number[order]
    new = np.append(True, (number[1:] != number[:-1]) | (starts[1:] > stops[:-1]))
    runs = np.flatnonzero(new)
    return starts[runs], np.maximum.reduceat(stops, runs), items[runs]


def _intersect(windows, at, rarity, lengths, ends, positions, keys, slop):
    """Windows with the first and last position of their matches, from the rarest term to the most frequent."""
    offset = rarity[windows, 0]
    term = at[windows, offset]
    n = lengths[term]
    steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    place = positions[np.repeat(ends[term] - n, n) + steps].astype(np.int64)
    window = np.repeat(windows, n)
    start = place - np.repeat(offset, n)
    low, high = place, place
    for k in range(1, rarity.shape[1]):
        offset = rarity[window, k]
        base = at[window, offset].astype(np.int64) << 32
        target = start + offset
        near = np.searchsorted(keys, base | np.maximum(target - slop, 0))
        near = np.minimum(near, len(keys) - 1)
        hit = (keys[near] >= (base | np.maximum(target - slop, 0))) & (keys[near] <= base + target + slop) & (target + slop >= 0)
        window, start = window[hit], start[hit]
        place = positions[near[hit]]
        low, high = np.minimum(low[hit], place), np.maximum(high[hit], place)
    return window, low, high + 1


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    match = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
    for batch in batches:
        for k in range(batch.num_rows):
            ids = batch.column("ids")[k].values
            words = np.frombuffer(batch.column("words")[k].as_py(), np.int32)
            docs, starts, stops, items = (batch.column(c)[k].values for c in (
                "found_doc", "found_start", "found_stop", "found_item"))
            docs, starts, stops = (np.asarray(x, dtype=np.int64) for x in (docs, starts, stops))
            order = np.lexsort((stops, starts, docs))
            docs, starts, stops = docs[order], starts[order], stops[order]
            # Words covered: a match adds what reaches beyond all earlier ones of its document.
            base = docs << 32
            reach = np.maximum.accumulate(np.append(0, base + stops))[:-1] if len(docs) else base
            hits = np.zeros(len(words), dtype=np.int64)
            np.add.at(hits, docs, np.maximum(0, base + stops - np.maximum(base + starts, reach)))
            ends = np.searchsorted(docs, np.arange(len(words) + 1))
            matches = pa.StructArray.from_arrays(
                [items.take(pa.array(order)), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())],
                fields=list(match))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(words, pa.int64()), pa.array(hits),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)],
                names=["id", "n_words", "n_hit", "matches"])
