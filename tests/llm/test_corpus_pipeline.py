"""Stages of the corpus pipeline on small documents, made up for the test."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def documents(spark, texts, lang="xa"):
    return spark.createDataFrame([(i, t, lang, "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_shared_lines_go_but_copies_stay_whole_for_the_next_stage(spark):
    copied = "first copied line\nsecond copied line\nthird copied line"
    lines = [f"line {k} of an article that was copied often" for k in range(20)]
    near = ["\n".join([*lines[:k % 20], f"changed for copy {k}", *lines[k % 20 + 1:]]) for k in range(30)]
    menu = [f"Menu\nstory {k} of many others" for k in range(30)]
    docs = documents(spark, [copied] * 25 + near + menu + ["first copied line\nanother text of its own"])
    kept = corpus_pipeline.drop_shared_lines(spark, docs, "")
    texts = [r["text"] for r in kept.collect()]
    assert texts.count(copied) == 25 and set(near) <= set(texts) and "another text of its own" in texts
    assert not any("Menu" in t for t in texts) and sum("story" in t for t in texts) == 30
    left = [r["text"] for r in corpus_pipeline.keep_one_of_similar(spark, kept, "").collect()]
    assert left.count(copied) == 1 and len(set(near) & set(left)) == 1 and len(left) == 33


def test_whole_pipeline_from_documents_to_sequences(spark, tmp_path):
    rng = random.Random(8)
    # Made-up words of two languages, with copies, a benchmark passage and a text without letters.
    words = {"xa": ["thaor", "wening", "orly", "inga", "thawen"], "xb": ["ichung", "schver", "ungich", "verö", "schö"]}
    text = lambda k: " ".join(rng.choice(words[k]) + rng.choice(words[k]) for _ in range(60))
    rows = [(i, text(k), k) for i, k in enumerate(["xa", "xb"] * 30)]
    leak = text("xa")
    rows += [(100 + i, rows[0][1], "xa") for i in range(15)] + [(200, rows[2][1] + " " + leak, "xa"), (201, "12 34", None), (202, None, "xa")]
    spark.createDataFrame([(i, t, k, "s", len(t or "")) for i, t, k in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found >= set(range(1, 60)) and not found & {200, 201, 202}
    assert len(found & {0, *range(100, 115)}) == 1


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    long_item = "one two three four five six seven eight nine tén"
    items = [("a", "yes"), ("b", "the sea"), ("c", long_item), ("d", None), ("e", "1, 2, 3, 4, 5, 6, 7, 8, 9.")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = ["yes " * 12, "ships on the sea", "1 2 3 4 5 6 7 8 9", "one two three four five six seven eight nine"]
    docs = documents(spark, [*clean, f"They ask: {long_item}?"])
    assert sorted(r["text"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == sorted(clean)


def test_unlabelled_documents_are_kept_if_they_have_letters(spark):
    texts = ["some words", "слова", "12 34 !!", ""]
    for lang in (None, "und"):
        kept = corpus_pipeline.keep_known_languages(spark, documents(spark, texts, lang), "")
        assert sorted(r["text"] for r in kept.collect()) == ["some words", "слова"]


def test_packed_sequences_hold_the_token_ids(spark):
    rows = corpus_pipeline.pack_sequences(spark, documents(spark, ["some words", "more words " * 5000]), "").collect()
    assert len(rows) > 2
    assert all(len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)


def test_stages_leave_columns_with_clashing_names_alone(spark, tmp_path):
    docs = documents(spark, [f"shared line\nthaor wening orly inga thawen {k} of its own" for k in range(12)])
    for name in ("_key", "__key", "n_lines", "n_dropped", "id", "score", "language", "group_id", "_others"):
        docs = docs.withColumn(name, F.concat(F.lit("own "), "doc_id"))
    spark.createDataFrame([("a", "x " * 12)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        rows = kept.collect()
        assert kept.columns == docs.columns and rows
        assert all(r[c] == f"own {r['doc_id']}" for r in rows for c in docs.columns[5:])
