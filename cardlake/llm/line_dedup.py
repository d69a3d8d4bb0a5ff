"""Drop lines that many documents share.

Every line is reduced to a key (white space stripped at both ends, A-Z as a-z),
the keys are hashed and exploded, and the documents of each hash are counted
with a partial aggregation, so a line in a third of all documents costs one row
per task. The positions of frequent lines go back to their documents and the
other lines are joined up again in order. Only hashes and positions are
shuffled for counting; each text moves once, to meet its positions.

Rows are told apart by their id and text together: repeated rows count as
separate documents and lose the same lines; null ids work like any other. A
null or empty text is one empty line. Empty keys are never dropped.

A text that consists of shared lines but for a small rest is a copy of others rather than
a text with boilerplate in it. With ``whole_from``, texts that would lose that share of their
characters or more keep all their lines, for a search for near copies to decide on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import checkpoint_root

_BLANKS = b" \t\n\x0b\x0c\r"


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add ``_row_key``, 128 bits that stand for the row's id and text; ``b`` stands for the text alone."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.withColumn("_row_key", F.struct(F.xxhash64(F.col(id_col), text).alias("a"),
                                            F.xxhash64(text, F.lit(1)).alias("b")))


def line_keys(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per non-empty line: the document's ``_row_key``, the ``line`` number, the ``hash`` of the line's key, and whether it is the ``first`` such line there."""
    return docs.select("_row_key", F.col(text_col).cast("string").alias("text")).mapInArrow(
        _lines, "_row_key struct<a: bigint, b: bigint>, line int, hash binary, first boolean")


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["_row_key", "line", "hash", "first"]
    for batch in batches:
        owners, numbers, hashes, firsts = [], [], [], []

        def flush():
            return pa.RecordBatch.from_arrays(
                [batch.column("_row_key").take(pa.array(owners, pa.int32())), pa.array(numbers, pa.int32()),
                 pa.array(hashes, pa.binary()), pa.array(firsts, pa.bool_())], names=names)

        for row, text in enumerate(batch.column("text")):
            seen = set()
            for number, line in enumerate((text.as_py() or "").encode().lower().split(b"\n")):
                if key := line.strip(_BLANKS):
                    digest = xxhash.xxh3_128_digest(key)
                    owners.append(row)
                    numbers.append(number)
                    hashes.append(digest)
                    firsts.append(digest not in seen)
                    seen.add(digest)
            if len(owners) > 100_000:
                yield flush()
                owners, numbers, hashes, firsts = [], [], [], []
        yield flush()


def frequent_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Hashes of line keys found in at least ``min_docs`` documents."""
    return (lines.where("first").groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_docs).select("hash"))


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text",
                        whole_from: float | None = None) -> DataFrame:
    """``docs`` with the text of its kept lines, plus ``n_lines`` before and ``n_dropped``."""
    checkpoint_root(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    keyed = _keyed(docs.select(*names), id_col, text_col)
    lines = line_keys(keyed, text_col)
    # From a table, not an aggregation, so that the join can deal a very frequent line to several tasks.
    found = lines.join(frequent_lines(lines, min_docs).checkpoint(), "hash", "left_semi")
    dropped = found.groupBy("_row_key").agg(F.collect_set("line").alias("_lines_dropped"))
    matched = keyed.join(dropped, "_row_key", "left").drop("_row_key") \
        .withColumn(text_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    schema = matched.drop("_lines_dropped").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, dropped in zip(batch.column(text_col), batch.column("_lines_dropped")):
                lines = text.as_py().split("\n")
                numbers = set(dropped.as_py() or ())
                left = "\n".join(x for i, x in enumerate(lines) if i not in numbers) if numbers else text.as_py()
                if whole_from is not None and numbers and len(left) <= (1 - whole_from) * len(text.as_py()):
                    left, numbers = text.as_py(), ()
                texts.append(left)
                counts.append(len(lines))
                gone.append(len(numbers))
            columns = {c: batch.column(c) for c in names}
            columns |= {text_col: pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()),
                        "n_dropped": pa.array(gone, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return matched.mapInArrow(reassemble, schema)
