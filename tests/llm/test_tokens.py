"""Ids put together from words against the tokenizer's own ids of whole texts."""

import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.tokens import Encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENCODER = Encoder(PATH)
# Made up to hold what the tokenizer treats in a special way.
ODD = ["don't stop", "L'ÉTÉ, l'été", "a'st 'll 're", "<|endoftext|>", "x<|ENDOFTEXT|>y", "3×4÷2", "İ.stanbul İ", "é.e", "..…!!", "12ab34", "ﬁn½ª", "中文abc，def", " a ", "a̸≠", "🙂🙂ab"]
PIECES = st.sampled_from([*ODD, " ", "\n", "the", "The", "é", "É", ",", ".", "'", "1", "́", "ß", "Σ", "ς", " ", "\t", "|"])


def check(texts):
    expected = [e.ids for e in ENCODER.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [x.tolist() for x in ENCODER.encode(pa.array(texts, pa.string()))] == expected


def test_odd_words_nulls_and_long_texts():
    check([*ODD, None, "", " \n", " ".join(ODD), "word, " * 50_000])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=4))
def test_any_mixture(texts):
    check(texts)
