"""Groups of similar documents against all pairs compared in plain Python."""

import random
import time

import numpy as np
import pytest

from cardlake.llm import jaccard_join
from cardlake.llm.jaccard_join import similar_groups


def grams(text, n):
    w = (text or "").lower().split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def brute_force(docs, n, percent):
    sets = [grams(t, n) for _, t in docs]
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {frozenset(docs[i][0] for i in range(len(docs)) if label[i] == x) for x in set(label)}, {d: len(s) for (d, _), s in zip(docs, sets)}


def corpus(seed):
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    docs, passage = [], words(60)
    for base in [words(k) for k in (2, 4, 12, 13, 30, 80, 150, 400)]:
        for _ in range(22):  # copies with more and more changed, added and lost words
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, len(base) // 40, len(base) // 25])):
                at = rng.randrange(len(text))
                text[at:at + rng.choice([0, 1, 1, 2])] = words(rng.choice([0, 1]))
                text = text or ["x"]
            docs.append(" ".join(text))
    docs += [" ".join(words(40) + passage + words(40)) for _ in range(30)] + [None, "", " \n", "one", "ONE", "one two", "One Two"]
    return list(enumerate(docs))


@pytest.mark.parametrize("n, percent, block_docs", [(3, 90, 1024), (5, 80, 7)])
def test_equals_all_pairs(spark, monkeypatch, n, percent, block_docs):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block_docs)
    docs = corpus(n)
    expected, sizes = brute_force(docs, n, percent)
    rows = similar_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), n, percent).collect()
    found = {}
    for r in rows:
        found.setdefault(r["group_id"] if r["group_id"] is not None else ("alone", r["doc_id"]), set()).add(r["doc_id"])
    assert {frozenset(g) for g in found.values()} == expected
    assert {r["doc_id"]: r["n_grams"] for r in rows} == sizes


def test_overlaps_of_dense_and_sparse_columns():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 90, k).astype(np.uint64)) for k in rng.integers(1, 60, 40)]
    shared = jaccard_join._overlaps(sets)
    assert all(shared[i, j] == len(np.intersect1d(a, b)) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)


def test_null_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "e f g h"), (None, None)], "doc_id long, text string")
    assert len({r["group_id"] for r in similar_groups(docs).collect()}) == 3
    assert similar_groups(docs.limit(0)).count() == 0


def test_shuffle_files_go_with_each_step(spark):
    """What the steps have shuffled does not pile up on disk until the last one."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffled()
    docs = spark.range(200).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 60), i -> i * (1 + id div 2)), if(id % 2 = 0, 'x', 'y')) as text")
    similar_groups(docs)
    deadline = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)  # files are removed in the background
    assert not shuffled() - before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
