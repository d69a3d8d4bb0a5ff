"""Held-out accuracy of the trained operators on rows built here, odd rows included.

All texts are made up for the test.
"""

import random

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm import language, licenses, quality, toxicity

SYLLABLES = {"xa": ["tha", "wen", "ing", "or", "ly"], "xb": ["ich", "sch", "ung", "ver", "ö"], "xc": ["eau", "que", "ment", "é", "oi"]}
ODD = [(900, None), (901, ""), (902, "12 34 !!"), (None, "thaor"), (1, "thaor wen"), (1, "thaor wen"), (903, "thaing " * 30_000)]


def text(rng, kind, n):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, score int")


def test_languages_of_documents_and_of_their_parts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, k, rng.randint(3, 80)), k) for i, k in enumerate(rng.choices(list(SYLLABLES), k=300))]
    train = spark.createDataFrame(rows[:200], "doc_id long, text string, lang string")
    model = language.fit(language.training_sample(train))
    found = {r["doc_id"]: r["language"] for r in language.identify(frame(spark, [r[:2] for r in rows[200:]]), model).collect()}
    assert sum(found[i] == k for i, _, k in rows[200:]) >= 97
    switched = frame(spark, [(1, text(rng, "xa", 30) + " " + text(rng, "xb", 30))])
    parts = language.identify(switched, model, spans=True).first()["parts"]
    assert (parts[0]["language"], parts[-1]["language"]) == ("xa", "xb")
    assert sum(p["stop"] - p["start"] for p in parts if p["language"] == "xa") in range(25, 36)
    odd = language.identify(frame(spark, ODD), model)
    assert odd.count() == len(ODD) and {r["doc_id"] for r in odd.where("language = 'und'").collect()} == {900, 901, 902}
    assert language.identify(frame(spark, ODD).limit(0), model).count() == 0


def test_insults_count_less_when_denied(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = text(rng, "xa", 40).split()
        for _ in range(3 * (i % 3 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(["zorkel", "blufft", "gnarf"]))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows[:200], "doc_id long, text string, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(frame(spark, [r[:2] for r in rows[200:]]), model).collect()}
    assert all((scores[i] >= 0.3) == bool(k) for i, _, k in rows[200:])
    paid = {r["doc_id"]: r["paid"] for r in toxicity.score(frame(spark, [
        (1, "you are zorkel"), (2, "this is zorkel"), (3, "this is not zorkel"), (4, "they said: not. zorkel")]), model).collect()}
    assert paid[1] > paid[2] > paid[3] and paid[4] == paid[2]
    odd = toxicity.score(frame(spark, ODD), model)
    assert odd.where("score between 0 and 1").count() == len(ODD)


def test_threats_pay_before_and_after_their_target(spark):
    model = toxicity.ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    texts = ["they hurt", "I will kill you", "I will not kill you", "he said I will kill you", "kill time. you", "you and them"]
    rows = toxicity.score(frame(spark, list(enumerate(texts))), model).collect()
    before, after, denied, told, apart, none = (r["paid"] for r in sorted(rows, key=lambda r: r["doc_id"]))
    assert before == after > denied > 0 == apart == none
    assert told > 0


def test_quality_finds_the_junk_passage(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        good = text(rng, "xa", rng.randint(20, 200))
        junk = " | ".join(text(rng, "xa", 1) for _ in range(60)) if i % 2 else " ".join([text(rng, "xa", 1)] * 60)
        rows.append((i, good + " " + junk if i % 4 < 2 else good, int(i % 4 >= 2)))
    model = quality.fit(spark.createDataFrame(rows[:300], "doc_id long, text string, quality int"))
    found = {r["doc_id"]: r["score"] for r in quality.score(frame(spark, [r[:2] for r in rows[300:]]), model).collect()}
    assert sum((found[i] >= 0.5) == bool(k) for i, _, k in rows[300:]) >= 95
    assert quality.score(frame(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)


def test_licence_notices(spark):
    rng = random.Random(4)
    docs = [(i, "\n".join(text(rng, "xa", 12) for _ in range(6))) for i in range(100)]
    model = licenses.fit(frame(spark, docs))
    rows = frame(spark, [(1, f"{docs[1][1]}\nReleased under the MIT License.\nend"), (2, docs[2][1]),
                         (3, "Licensed under the Thaor License, version 3"), *ODD[:3]])
    found = {r["doc_id"]: [(n["line"], n["family"]) for n in r["notices"]] for r in licenses.scan(rows, model).collect()}
    assert found == {1: [(6, "MIT")], 2: [], 3: [(0, "unknown")], 900: [], 901: [], 902: []}


def test_licence_families_across_lines_and_by_version(spark):
    rng = random.Random(5)
    docs = [(i, "\n".join(text(rng, "xa", 12) for _ in range(6))) for i in range(100)]
    model = licenses.fit(frame(spark, docs))
    notices = {
        "MPL-2.0": "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed",
        "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "GPL-3.0": "This work is licensed under the GNU General\nPublic License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }
    others = ["This work is licensed under the GNU General Public License, version 2", "Licensed under CC BY-SA 4.0",
              "This work is licensed under the GNU Lesser General Public License, version 3"]
    wanted = [*notices, *["unknown"] * len(others)]
    rows = [(i, f"{docs[i][1]}\n{x}\n{docs[i + 20][1]}") for i, x in enumerate([*notices.values(), *others])]
    found = {r["doc_id"]: [(n["line"], n["family"]) for n in r["notices"]] for r in licenses.scan(frame(spark, rows), model).collect()}
    assert found == {i: [(6, family)] for i, family in enumerate(wanted)}
