"""Token counts of whole texts by a byte-level BPE tokenizer, without encoding frequent words again.

No token of such a tokenizer crosses from a word into the white space before the
next one, so a text's count is the sum over its words, each with the blank
before it. Counts are looked up in two tiers, both inside the task that reads the
text: a small table of frequent words, broadcast to all tasks, and a cache that each
Python worker fills with the words it had to encode. No word is shuffled.

The frequent words come from a bounded random sample of documents. It decides only what
is broadcast, never a count: every word of every text is counted, and the tokenizer
itself gives all lengths.

A null or empty text has no bytes and no tokens. Repeated rows are counted each. A
text is worked through in slices, so only its longest unbroken word must fit in memory.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Documents in the sample that names the frequent words, about.
SAMPLE_DOCS = 4000
#: Words in the broadcast table.
FREQUENT_WORDS = 50_000
#: Words kept per Python worker; when there are more, its cache starts anew.
KEPT_WORDS = 500_000
#: Characters of the longest word that is kept.
LONGEST_KEPT = 64
#: Characters split into words at once.
SLICE = 1 << 20

# White space as the tokenizer sees it: all but the last of a run belongs together, a blank joins the next word.
_WORDS = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
_CUT = regex.compile(r"(?<=\S)(?= \S)")


class _Cache(dict):
    """Token counts of the words this worker has met outside the frequent ones."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = n
        return n


class _Frequent(dict):
    """The broadcast table; other words are asked of the worker's cache."""

    def __init__(self, counts: dict[str, int], cache: _Cache):
        super().__init__(counts)
        self.cache = cache

    def __missing__(self, word: str) -> int:
        return self.cache[word]


_CACHES: dict[str, _Cache] = {}


def _cache(definition: str) -> _Cache:
    """The worker's cache for this tokenizer; it stays for later tasks."""
    if definition not in _CACHES:
        _CACHES[definition] = _Cache(Tokenizer.from_str(definition))
    return _CACHES[definition]


def _definition(path: str) -> tuple[str, list[str]]:
    """The tokenizer's file without cutting and padding, and the special strings it finds in texts."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    split, added = told["pre_tokenizer"] or {}, told["added_tokens"]
    if (told["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
        raise ValueError(f"{path} is no plain byte-level tokenizer, so its words can't be counted one by one")
    return json.dumps(told | {"truncation": None, "padding": None}), [t["content"] for t in added]


def _slices(text: str) -> Iterator[str]:
    """The text in parts that end where a word does."""
    start = 0
    while len(text) - start > SLICE and (cut := _CUT.search(text, start + SLICE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _frequent(docs: DataFrame, special: regex.Pattern | None, sample_docs: int) -> list[str]:
    """The commonest words of a random sample of documents."""
    share = min(1.0, sample_docs / max(1, docs.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column("_text"):
                for part in special.split(text.as_py() or "") if special else [text.as_py() or ""]:
                    for piece in _slices(part):
                        seen.update(w for w in _WORDS.findall(piece) if len(w) <= LONGEST_KEPT)
                if len(seen) > 4 * FREQUENT_WORDS:
                    seen = Counter(dict(seen.most_common(FREQUENT_WORDS)))
        if top := seen.most_common(FREQUENT_WORDS):
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top]), pa.array([n for _, n in top], pa.int64())], names=["word", "n"])

    found = docs.select("_text").sample(share, seed=1).mapInArrow(run, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    return [r["word"] for r in top.collect()]


def count_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every text, as the tokenizer file at ``path`` encodes it.

    Strings of added special tokens inside a text count as one token each, which is the library's default.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = T.StructType([source.schema[id_col]]).add("n_bytes", "long").add("n_tokens", "long")
    definition, added = _definition(path)
    # Longer special strings win where several begin at one place.
    special = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
    words = _frequent(source, special, sample_docs)
    counts = dict(zip(words, (len(e.ids) for e in Tokenizer.from_str(definition).encode_batch(words, add_special_tokens=False))))
    sent = docs.sparkSession.sparkContext.broadcast((definition, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, counts = sent.value
        lengths = _Frequent(counts, _cache(definition)).__getitem__
        for batch in batches:
            totals = []
            for text in batch.column("_text"):
                parts = special.split(text.as_py() or "") if special else [text.as_py() or ""]
                totals.append(len(parts) - 1 + sum(sum(map(lengths, _WORDS.findall(piece))) for part in parts for piece in _slices(part)))
            size = pc.fill_null(pc.binary_length(batch.column("_text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(id_col), size, pa.array(totals, pa.int64())], names=schema.names)

    return source.mapInArrow(run, schema)
