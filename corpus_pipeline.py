"""From raw documents to packed training sequences, one operator a stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the same columns; the last returns token pieces in sequences. A stage's
result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import decontaminate, jaccard_join, language, line_dedup, packing
from cardlake.session import scratch_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Share of its words that a document's language must have.
LEAST_LANGUAGE_SCORE = 0.4
#: Share of shared lines from which a document is taken for a copy; those that the next stage joins share more.
COPIED_SHARE = 0.8
#: Texts of ten or more words, as the benchmark search counts them.
_TEN_WORDS = r"^[^0-9A-Za-z\x{80}-\x{10FFFF}]*+(?:[0-9A-Za-z\x{80}-\x{10FFFF}]++[^0-9A-Za-z\x{80}-\x{10FFFF}]++){9}[0-9A-Za-z\x{80}-\x{10FFFF}]"


#: Texts handed to a Python worker at once.
TEXTS_AT_ONCE = 1000


def small_batches(stage: Stage) -> Stage:
    """Documents are long for rows, so they go to Python few at a time; the session keeps that setting."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))
        return stage(spark, docs, folder)

    return run_stage


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column, whose name is free, that tells rows apart by id and text, so that null and repeated ids do no harm."""
    name = "_key"
    while name in map(str.lower, docs.columns):
        name = "_" + name
    return docs.withColumn(name, F.xxhash64("doc_id", "text", F.lit(3))), name


@small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, or of no one language.

    If no document is labelled with a language, only those without letters go.
    """
    model = language.fit(language.training_sample(docs))
    keyed, key = _keyed(docs)
    found = language.identify(keyed, model, id_col=key)
    # Documents without letters have the score 0.
    unknown = F.col("score") < LEAST_LANGUAGE_SCORE
    if model.languages != ["und"]:
        unknown |= F.col("language") == "und"
    rejected = found.where(unknown).select(key).distinct()
    return keyed.join(rejected, key, "left_anti").select(*docs.columns)


@small_batches
def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that ten or more documents share out of all of them; documents left without text go.

    Copies and near copies, which consist of shared lines, go on whole to the next stage.
    """
    # The other columns travel as one, so that none is taken for a count of lines.
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"))
    kept = line_dedup.drop_frequent_lines(rows, min_docs=10, whole_from=COPIED_SHARE).where(F.trim("text") != "")
    own = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[own.get(c, F.col("_others")[c]).alias(c) for c in docs.columns])


@small_batches
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents joined by a similarity of 0.8 on five-word shingles, the one with the smallest key stays."""
    keyed, key = _keyed(docs)
    groups = jaccard_join.similar_groups(keyed, n=5, percent=80, id_col=key)
    # Documents without words are no copies of each other.
    kept = groups.groupBy(F.coalesce("group_id", key), F.col("group_id").isNull()).agg(F.min(key).alias(key))
    return keyed.join(kept.select(key), key, "left_semi").dropDuplicates([key]).select(*docs.columns)


@small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote ten or more consecutive words of a benchmark item.

    Shorter items are not searched: a few common words are no sign of a leak.
    """
    keyed, key = _keyed(docs)
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.col("text").rlike(_TEN_WORDS))
    found = decontaminate.index_and_search(keyed, items, doc_id_col=key)
    return keyed.join(found.where("n_hit > 0").select(F.col("id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


@small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents left, as token pieces with their ids in sequences of 4096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is kept in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{base}/{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
