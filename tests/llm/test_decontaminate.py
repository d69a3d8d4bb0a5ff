"""Index search against a plain scan of every word sequence."""

import random
import re

from cardlake.llm.decontaminate import build_index, index_and_search, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, size):
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(size, len(p))
            for i in range(len(p) - n + 1 if p else 0):
                for j in range(len(w) - n + 1):
                    if w[j:j + n] == p[i:i + n]:
                        hit.update(range(j, j + n))
                        found.add(str(item))
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_equals_a_plain_scan(spark):
    rng = random.Random(4)
    vocabulary = ["a", "b", "c", "É", "d1", "Zz"]  # few words, so that many passages recur
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 3, 9, 40, 200]))) for i in range(120)]
    docs += [(None, text(50)), (5, docs[5][1]), (5, text(30)), (900, None), (901, ""), (902, text(30_000))]
    items = [(i, text(rng.choice([0, 2, 4, 5, 12]))) for i in range(30)] + [(31, None), (3, "a b c a b c")]
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (40, 1 << 20):
        got = search(build_index(d), b, window=5, block_bytes=block_bytes).collect()
        assert sorted(((r["id"], r["n_words"], r["n_hit"], sorted({m["item_id"] for m in r["matches"]})) for r in got),
                      key=repr) == brute_force(docs, items, 5)
        at_once = index_and_search(d, b, window=5, block_bytes=block_bytes)
        assert sorted(at_once.collect(), key=repr) == sorted(got, key=repr)


def test_documents_are_searched_by_one_python_worker_a_task(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    items = spark.createDataFrame([(k, f"b c {k}") for k in range(9)], "item_id long, text string")
    for found in (index_and_search(docs, items, window=2, block_bytes=4), search(build_index(docs), items, window=2, block_bytes=4)):
        found.explain()
    once, twice = (plan.count("MapInArrow") for plan in capsys.readouterr().out.split("== Physical Plan ==")[1:])
    assert (once, twice) == (1, 2)


def test_near_matches_allow_changed_words(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = [(1, "so one two really three four five six seven eight nine ten"), (2, "ten nine eight seven six five four"),
            (3, passage.upper())]
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    hits = lambda slop: {r["id"] for r in search(index, items, slop=slop).collect() if r["n_hit"]}
    assert hits(0) == {3}
    assert hits(1) == {1, 3}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search(build_index(empty), items).count() == 0
    assert [tuple(r)[:3] for r in search(build_index(docs), items).collect()] == [(1, 2, 0)]


def test_items_without_an_id_are_searched(spark):
    index = build_index(spark.createDataFrame([(1, "a b c d e f"), (2, "x")], "doc_id long, text string"))
    items = spark.createDataFrame([(None, "b c"), ("", "c d"), (None, "e f")], "item_id string, text string")
    found = {r["id"]: (r["n_hit"], sorted(map(tuple, r["matches"]), key=repr)) for r in search(index, items, window=2).collect()}
    assert found == {1: (5, [("", 2, 4), (None, 1, 3), (None, 4, 6)]), 2: (0, [])}
