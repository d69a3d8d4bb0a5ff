"""Jobs over a folder of corpus tables, one function of ``(spark, folder)`` each.

``documents`` holds doc_id, text, lang, source and n_chars, ``labels`` quality
and toxicity marks of some documents, ``pages`` raw web pages, ``benchmark``
test items and ``embeddings`` labelled vectors. The operators keep their own general results; these functions give
one row per document, page or vector with short digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import (
    decontaminate, fingerprints, hard_negatives, html_text, jaccard_join, language, licenses, line_dedup, packing, quality,
    samples, token_counts, toxicity, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    kept = line_dedup.drop_frequent_lines(_table(spark, folder, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-word passages of the benchmark in every document: words hit and items found."""
    index = decontaminate.build_index(_table(spark, folder, "documents"))
    found = decontaminate.search(index, _table(spark, folder, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 4096."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half comes from the next one."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(docs.withColumn("sig", fingerprints.signature(F.col("text"))), ["text", "sig"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    rows = rows.withColumn("n_chars", size.cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), size - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sig", "next_sig",
                       fingerprints.signature(F.col("edited")).alias("edited_sig"))
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("sig")).alias("fingerprint"),
                       fingerprints.as_text(F.col("edited_sig")).alias("edited_fingerprint"),
                       fingerprints.likeness(F.col("sig"), F.col("edited_sig")).alias("near_edited"),
                       F.coalesce(fingerprints.likeness(F.col("sig"), F.col("next_sig")), F.lit(0.0)).alias("near_next"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by a Jaccard similarity of 0.9 on three-word shingles, named by their smallest id."""
    found = jaccard_join.similar_groups(_table(spark, folder, "documents"), n=3, percent=90)
    # Stored first, so that Spark can split the join where a group is large.
    smallest = found.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id")).checkpoint()
    return found.join(smallest, "group_id", "left").select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _remainder(divisor: int):
    """The part of the data a document belongs to, for holding out a share of the labels."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(language.training_sample(docs.where(_remainder(3) != 1)))
    return language.identify(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score")


#: Labelled documents to learn from, at most about so many; their ids and labels are sent to all tasks.
LABELLED_DOCS = 40_000


def _labelled(spark: SparkSession, folder: str, label: str, learned: Column) -> DataFrame:
    """A bounded sample of the documents with the mark ``label`` that may be ``learned``; no text is shuffled."""
    known = _table(spark, folder, "labels").where(F.col(label).isNotNull() & learned).select("doc_id", label)
    return _table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(samples.sample_rows(known, LABELLED_DOCS)), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    model = toxicity.fit(_labelled(spark, folder, "toxic", _remainder(4) != 2))
    return toxicity.score(_table(spark, folder, "documents"), model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    model = quality.fit(_labelled(spark, folder, "quality", _remainder(5) != 0))
    return quality.score(_table(spark, folder, "documents"), model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without the site around it."""
    return html_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, with the families named in it."""
    docs = _table(spark, folder, "documents")
    return licenses.scan(docs, licenses.fit(docs)).select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"), "notices")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of every embedding, whitened."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=4).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh has its label moved on, as a share of wrong labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(_table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
