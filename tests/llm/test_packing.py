"""Packed sequences: every id once, no overlap, little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from cardlake.llm.packing import fractional_patterns, pack_documents, packing_plan

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_plan_holds_the_histogram_exactly_and_is_nearly_full():
    rng = random.Random(3)
    for many in (40, 5000):
        histogram = Counter(min(256, int(rng.lognormvariate(3.3, 1)) + 1) for _ in range(many))
        used, sequences = Counter(), 0
        for times, pattern in packing_plan(histogram):
            assert sum(s * k for s, k in pattern.items()) <= 256
            used.update({s: k * times for s, k in pattern.items()})
            sequences += times
        assert used == histogram
        assert sequences <= sum(s * n for s, n in histogram.items()) / 256 * 1.01 + 1


def test_fractional_optimum_of_a_known_case():
    # Three pieces of 4 and three of 6 in rolls of 10: three rolls.
    _, use = fractional_patterns(np.array([4, 6]), np.array([3.0, 3.0]), 10)
    assert abs(use.sum() - 3) < 1e-6


def test_every_id_lies_in_one_place(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice(["the", "Bank,", "card-number", "é", "17", "unbelievable"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 20, 300, 900, 2500]))) for i in range(150)]
    docs += [(None, "a b"), (1, docs[1][1]), (1, "other"), (990, None), (991, ""), (992, text(40_000))]
    df = spark.createDataFrame([(i, t, 3) for i, t in docs], "doc_id long, text string, offset int").repartition(5)
    rows = pack_documents(df, PATH, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for i, t in docs)
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == r["length"]
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"], r["doc_tokens"]].append((r["start"], r["ids"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert sum(r["length"] for r in rows) == sum(len(ids) * n for (_, ids), n in expected.items())
    for (doc, ids), n in expected.items():
        if n == 1:
            assert tuple(x for _, part in sorted(whole[doc, len(ids)]) for x in part) == ids
    tokens = sum(r["length"] for r in rows)
    assert len(sequences) <= tokens / 4096 * 1.02 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
