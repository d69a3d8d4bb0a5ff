"""Token counts by looked-up words equal those of the tokenizer over whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cardlake.llm import token_counts
from cardlake.llm.token_counts import count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: white space, marks, digits, contractions and special strings in odd places.
PARTS = ["the", "Don't", "we'll'", " ", "  ", "\n", "\n\n", "\t ", " ", " ", "\x1c", "\x85", "naïve", "мир", "東京都", "12345", "١٢", "...",
         "=====", "<|endoftext|>", "<|endof", "|>", "é", "🙂", "࢏", "'s", "' s", "x" * 90]


TOKENIZER = Tokenizer.from_file(PATH)


def expected(texts):
    return [len(TOKENIZER.encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("sample_docs", [0, 50, 10**9])
def test_counts_equal_the_library_whatever_is_broadcast(spark, monkeypatch, sample_docs):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    texts += [None, "", " ", "  ", "<|endoftext|>", " <|endoftext|> "]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x"), (3, texts[3], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5)
    out = count_tokens(df, PATH, sample_docs=sample_docs)
    assert out.columns == ["doc_id", "n_bytes", "n_tokens"]
    found = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in out.collect())
    ids, every = [-1 if i is None else i for i, _, _ in rows], [t for _, t, _ in rows]
    assert found == sorted(zip(ids, [len((t or "").encode()) for t in every], expected(every)))


def test_long_text_is_cut_between_words(monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE", 20)
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choice(PARTS[:-1]) for _ in range(40)).replace("<|endoftext|>", "")
        parts = list(token_counts._slices(text))
        assert "".join(parts) == text
        assert sum(expected(parts)) == expected([text])[0]


def test_empty_table_and_other_kinds_of_tokenizer(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH.replace("byte_bpe_50k", "word_bpe_49k"))
