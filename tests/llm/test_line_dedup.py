"""Line removal against a plain count of documents per line."""

import random
from collections import Counter

from cardlake.llm.line_dedup import drop_frequent_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def brute_force(docs, least):
    lines = [(i, (t or "").split("\n")) for i, t in docs]
    count = Counter(k for _, ls in lines for k in {key(x) for x in ls})
    kept = [(i, [x for x in ls if not key(x) or count[key(x)] < least], ls) for i, ls in lines]
    return sorted(((i, "\n".join(k), len(ls), len(ls) - len(k)) for i, k, ls in kept), key=repr)


def test_equals_a_plain_count(spark):
    rng = random.Random(2)
    pool = ["Share this", "  share THIS\t", "É x", "é x", " É x", "", " ", "menu\r"] + [f"line {i}" for i in range(60)]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.choice([1, 2, 5, 30])))) for i in range(80)]
    docs += [(None, "Share this\nown"), (None, None), (3, docs[3][1]), (3, "other"), (99, ""), (100, "\n".join(["x"] * 5000 + ["menu"]))]
    df = spark.createDataFrame([(i, t, 7, "s") for i, t in docs], "doc_id long, text string, n_lines int, _key string").repartition(4)
    got = drop_frequent_lines(df, min_docs=10)
    assert got.columns == ["doc_id", "text", "_key", "n_lines", "n_dropped"]
    assert sorted((tuple(r[c] for c in ("doc_id", "text", "n_lines", "n_dropped")) for r in got.collect()), key=repr) == brute_force(docs, 10)


def test_empty_table(spark):
    assert drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
