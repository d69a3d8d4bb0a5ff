"""Fingerprint likeness against the generalised Jaccard similarity worked out in plain Python."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from cardlake.llm.fingerprints import likeness, signature, with_next


def similarity(a, b):
    a, b = ({w: 1 + math.log(n) for w, n in Counter(t.split()).items()} for t in (a, b))
    words = {*a, *b}
    return sum(min(a.get(w, 0), b.get(w, 0)) for w in words) / sum(max(a.get(w, 0), b.get(w, 0)) for w in words)


def test_likeness_estimates_the_similarity(spark):
    rng = random.Random(1)
    pairs = []
    for k in range(200):
        base = [f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(400)]
        pairs.append((" ".join(base), " ".join(base[: k * 2] + [f"x{rng.randrange(900)}" for _ in range(400 - k * 2)])))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness(signature(F.col("a")), signature(F.col("b"))).alias("got"))
    errors = [r["got"] - similarity(r["a"], r["b"]) for r in rows.collect()]
    # Word counts are very uneven here, where the estimate is known to run low.
    assert -0.08 < sum(errors) / len(errors) < 0.01
    assert sum(map(abs, errors)) / len(errors) < 0.1


def test_likeness_is_unbiased_where_words_stand_once(spark):
    pairs = [(" ".join(f"{k}w{i}" for i in range(300)), " ".join(f"{k}w{i}" for i in range(k, k + 300))) for k in range(0, 300, 2)]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness(signature(F.col("a")), signature(F.col("b"))).alias("got"))
    errors = [r["got"] - similarity(r["a"], r["b"]) for r in rows.collect()]
    assert abs(sum(errors) / len(errors)) < 0.02


def test_equal_and_empty_texts(spark):
    rows = spark.createDataFrame([("a b a", "a b a"), ("", " \n"), ("a", "")], "a string, b string")
    assert [r[0] for r in rows.select(likeness(signature(F.col("a")), signature(F.col("b")))).collect()] == [1.0, 1.0, 0.0]


def test_next_document_goes_round(spark):
    ids = random.Random(2).sample(range(10_000), 300)
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(5)
    follows = dict(zip(sorted(ids), sorted(ids)[1:] + [min(ids)]))
    assert {r["doc_id"]: r["next_text"] for r in with_next(df, ["text"]).collect()} == {a: f"t{b}" for a, b in follows.items()}
    assert with_next(df.limit(0), ["text"]).count() == 0
    assert with_next(df.where(F.col("doc_id") == ids[0]), ["text"]).first()["next_text"] == f"t{ids[0]}"
