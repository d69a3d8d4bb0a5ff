"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from its shape (capitals,
symbols, repeated words, word lengths, sentence ends). Gated attention gives every passage a
weight, the weighted sum represents the document, and a logistic unit scores it.
Only documents are labelled: the attention learns by itself which passages
decide. Passages are encoded in the tasks; only the encodings of a bounded
sample of labelled documents reach the driver for training.

A null or empty text is one passage without words. Repeated rows are each scored and may each be learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.samples import sample_per_label
from cardlake.llm.words import SPACED, Words, text_blocks

#: Words of a passage.
PASSAGE = 48
#: Labelled documents in the training sample, half of them of each label where there are enough.
SAMPLE_DOCS = 4000
#: Passages of one training document; a longer one is spread evenly over so many.
SAMPLE_PASSAGES = 64
HIDDEN = 12

_KINDS = [np.array([b < 128 and test(chr(b)) for b in range(256)], dtype=np.uint8) for test in (
    str.isupper, str.isdigit, lambda c: c in "|", lambda c: c in "!?", lambda c: c in ".,;:",
    lambda c: c.isprintable() and not c.isalnum() and c not in " |!?.,;:'\"-()")]
FEATURES = len(_KINDS) + 6


def _passages(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encodings of all passages of a block, and each text's first passage (one entry more than texts)."""
    counts = words.counts()
    passages = np.maximum(1, -(-counts // PASSAGE))
    bounds = np.append(0, np.cumsum(passages))
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
    owner = np.repeat(bounds[:-1], counts) + place // PASSAGE
    size = words.ends - words.starts
    total = lambda values: np.bincount(owner, values, bounds[-1])
    n, characters = total(np.ones(len(owner))), total(size)
    out = np.zeros((bounds[-1], FEATURES), np.float32)
    for k, kind in enumerate(_KINDS):
        sums = np.append(0, np.cumsum(kind[data], dtype=np.int64))
        out[:, k] = total(sums[words.ends] - sums[words.starts]) / np.maximum(characters, 1)
    before = np.roll(words.hashes, 1)
    out[:, -6] = total((words.hashes == before) & (place > 0)) / np.maximum(n, 1)
    order = np.lexsort((words.hashes, owner))
    new = np.append(True, (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1]))[: len(order)]
    out[:, -5] = np.bincount(owner[order], new, bounds[-1]) / np.maximum(n, 1)
    out[:, -4] = characters / np.maximum(n, 1) / 10
    out[:, -3] = total(size > 20) / np.maximum(n, 1)
    out[:, -2] = np.log1p(n) / 4
    out[:, -1] = total(size == 1) / np.maximum(n, 1)
    return out, bounds


@dataclass
class QualityModel:
    """Encoder, the two attention gates, attention and output weights, in that order, and the features' scale."""

    weights: list[np.ndarray]
    mean: np.ndarray
    spread: np.ndarray


def _forward(model: QualityModel, x: np.ndarray, bag: np.ndarray, bags: int) -> dict[str, np.ndarray]:
    encode, gate, open_, attend, out = model.weights
    x = np.append((x - model.mean) / model.spread, np.ones((len(x), 1)), axis=1)
    h = np.tanh(x @ encode)
    g, o = np.tanh(h @ gate), 1 / (1 + np.exp(-h @ open_))
    a = np.exp(np.clip((g * o) @ attend, -20, 20))
    a = a / np.bincount(bag, a, bags)[bag]
    z = np.stack([np.bincount(bag, a * column, bags) for column in h.T], axis=1)
    p = 1 / (1 + np.exp(-np.clip(z @ out[:-1] + out[-1], -30, 30)))
    return {"x": x, "h": h, "g": g, "o": o, "a": a, "z": z, "p": p}


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, rounds: int = 60, seed: int = 1) -> QualityModel:
    """Train on encoded documents by gradient steps (Adam) on the log loss."""
    rng = np.random.default_rng(seed)
    shape = [(FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN + 1,)]
    every = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    model = QualityModel([rng.normal(0, 0.3, s) for s in shape], every.mean(axis=0), every.std(axis=0) + 0.02)
    first, second, step = [np.zeros(s) for s in shape], [np.zeros(s) for s in shape], 0
    for _ in range(rounds if bags else 0):
        for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 128)):
            bag = np.repeat(np.arange(len(batch)), [len(bags[i]) for i in batch])
            f = _forward(model, np.concatenate([bags[i] for i in batch]), bag, len(batch))
            _, gate, open_, attend, out = model.weights
            error = (f["p"] - labels[batch]) / len(batch)
            to_z = np.outer(error, out[:-1])[bag]
            worth = (to_z * f["h"]).sum(axis=1)
            to_a = f["a"] * (worth - np.bincount(bag, f["a"] * worth, len(batch))[bag])
            to_gated = np.outer(to_a, attend)
            to_g, to_o = to_gated * f["o"] * (1 - f["g"] ** 2), to_gated * f["g"] * f["o"] * (1 - f["o"])
            to_h = (to_z * f["a"][:, None] + to_g @ gate.T + to_o @ open_.T) * (1 - f["h"] ** 2)
            slopes = [f["x"].T @ to_h, f["h"].T @ to_g, f["h"].T @ to_o, (f["g"] * f["o"]).T @ to_a,
                      np.append(f["z"].T @ error, error.sum())]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                model.weights[k] = model.weights[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, label_col: str = "quality", text_col: str = "text", limit: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from about ``limit`` labelled documents (label 1: good), half of them of each label where there are enough."""
    known = docs.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("double").alias("label"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                x, bounds = _passages(Words(data, offsets, SPACED), data)
                bags = []
                for a, b in zip(bounds, bounds[1:]):
                    chosen = a + np.arange(min(b - a, SAMPLE_PASSAGES)) * (b - a) // min(b - a, SAMPLE_PASSAGES)
                    bags.append(x[chosen].ravel())
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(row, len(bags)), pa.array(bags, pa.list_(pa.float32()))],
                                                 names=["label", "bag"])

    rows = sample_per_label(known, "label", limit).mapInArrow(encode, "label double, bag array<float>").collect()
    return fit_bags([np.array(r["bag"]).reshape(-1, FEATURES) for r in rows], np.array([r["label"] for r in rows]))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document ``score`` (0 to 1, higher is better), its ``passages`` and the one that ``decides``, by number."""
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = T.StructType([source.schema[id_col]])
    for field in T.StructType.fromDDL("score double, passages int, decides int"):
        schema.add(field)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("_text")):
                x, bounds = _passages(Words(data, offsets, SPACED), data)
                sizes = np.diff(bounds)
                bag = np.repeat(np.arange(len(sizes)), sizes)
                f = _forward(sent.value, x, bag, len(sizes))
                most = np.lexsort((-f["a"], bag))[bounds[:-1]] - bounds[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).slice(row, len(sizes)), pa.array(f["p"]), pa.array(sizes, pa.int32()), pa.array(most, pa.int32())],
                    names=schema.names)

    return source.mapInArrow(run, schema)
