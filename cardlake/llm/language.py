"""Language of words and documents by a linear-chain conditional random field.

Every word has hashed features: its first and last bytes, a run from its middle
and the word itself, which is the lexicon entry. Their learned weights and the
learned transitions between languages give each word's probability of each
language by the forward-backward algorithm, so a few foreign words in a sentence
are told from a change of language. A document's language is the one with the
largest sum over its words.

The model is fitted on a sample of labelled documents that ``SAMPLE_DOCS`` and
``SAMPLE_CHARS`` bound; pieces of different documents are put into one chain there, so that
changes of language are learned too. All texts are labelled whole.

A document without letters has the language ``und`` and score 0.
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
from cardlake.llm.words import LETTERED, Words, text_blocks

#: Labelled documents in the training sample, and characters taken from each, at a place drawn by its hash.
SAMPLE_DOCS, SAMPLE_CHARS = 4000, 2000
#: Words in one chain; longer texts are several chains.
CHAIN = 48
#: Hashed weights per language.
_SLOTS = 1 << 18
_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


@dataclass
class LanguageModel:
    """``weights`` of hashed features (slots by languages) and log ``transitions`` between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Weight slots of each word: affixes, an n-gram and the word itself."""
    middle = (words.starts + words.ends) // 2
    kinds = [words.prefixes(2), words.prefixes(4), words.suffixes(2), words.suffixes(4),
             words.spans(np.maximum(middle - 2, words.starts), np.minimum(middle + 2, words.ends)), words.hashes]
    return np.stack([((h + np.uint64(k << 50)) >> np.uint64(7)) % np.uint64(_SLOTS) for k, h in enumerate(kinds)],
                    axis=1).astype(np.int64)


def _marginals(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: each word's language probabilities and the expected transitions.

    ``scores`` is chains by words by languages; words after a chain's end have equal scores.
    """
    step = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, scores.shape[1]):
        now = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        now = (local[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    after = local[:, 1:] * backward[:, 1:]
    norm = np.einsum("bti,ij,btj->bt", forward[:, :-1], step, after)
    pairs = np.einsum("bti,btj->ij", forward[:, :-1] / norm[:, :, None], after) * step
    return both / both.sum(axis=2, keepdims=True), pairs


def training_sample(docs: DataFrame, label_col: str = "lang", text_col: str = "text", limit: int = SAMPLE_DOCS) -> list[tuple[str, str]]:
    """About ``limit`` labelled excerpts, as many of each language where there are enough, from hashed places in the texts."""
    text = F.col(text_col).cast("string")
    start = F.pmod(F.xxhash64(text), F.greatest(F.char_length(text) - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    known = docs.where(F.col(label_col).isNotNull() & (text != "")).select(F.col(label_col).cast("string").alias("label"), text.alias("text"))
    rows = sample_per_label(known, "label", limit).select("label", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
    return sorted((r["label"], r["text"]) for r in rows.collect())


def fit(sample: list[tuple[str, str]], rounds: int = 4, seed: int = 1) -> LanguageModel:
    """Maximise the probability of the sample's labels, by gradient steps over chains of words."""
    rng = np.random.default_rng(seed)
    languages = sorted({label for label, _ in sample}) or ["und"]
    k = len(languages)
    model = LanguageModel(languages, np.zeros((_SLOTS, k), np.float32), np.zeros((k, k)))
    features, labels = [], []
    for row, data, offsets in text_blocks(pa.array([text for _, text in sample], pa.string())):
        words = Words(data, offsets, LETTERED)
        label = [languages.index(x) for x, _ in sample[row : row + len(offsets) - 1]]
        features.append(_features(words))
        labels.append(np.repeat(label, words.counts()))
    if k < 2 or not features:
        return model
    features, labels = np.concatenate(features), np.concatenate(labels)
    # Runs of half a chain, paired at random: about half of the chains change language in the middle or stay.
    half = CHAIN // 2
    runs = np.arange(len(labels) // half * half).reshape(-1, half)
    seen, moved = np.full(model.weights.shape, 1e-3, np.float32), np.full((k, k), 1e-3)
    for _ in range(rounds):
        mixed_runs = np.concatenate([runs[: len(runs) // 4 * 4 // 2].reshape(-1, CHAIN) if len(runs) > 3 else runs[:0].reshape(0, CHAIN),
                                     runs[rng.permutation(len(runs))][: len(runs) // 2 * 2].reshape(-1, CHAIN)])
        for batch in np.array_split(rng.permutation(len(mixed_runs)), max(1, len(mixed_runs) // 256)):
            chains = mixed_runs[batch]
            if not len(chains):
                continue
            slots, truth = features[chains], labels[chains]
            found, pairs = _marginals(model.weights[slots].sum(axis=2), model.transitions)
            error = np.eye(k)[truth] - found
            rows, where = np.unique(slots, return_inverse=True)
            slope = np.zeros((len(rows), k), np.float32)
            spread = np.repeat(error.reshape(-1, k), slots.shape[2], axis=0)
            for c in range(k):
                slope[:, c] = np.bincount(where.ravel(), spread[:, c], len(rows))
            seen[rows] += slope**2
            model.weights[rows] += 0.3 * slope / np.sqrt(seen[rows])
            wanted = np.bincount((truth[:, :-1] * k + truth[:, 1:]).ravel(), minlength=k * k).reshape(k, k)
            slope = wanted - pairs
            moved += slope**2
            model.transitions += 0.3 * slope / np.sqrt(moved)
    return model


def _word_probabilities(words: Words, model: LanguageModel) -> np.ndarray:
    """Language probabilities of all words of a block."""
    counts, k = words.counts(), len(model.languages)
    scores = np.zeros((len(words.hashes), k), np.float32)
    for slots in _features(words).T:
        scores += model.weights[slots]
    place = np.arange(len(scores)) - np.repeat(words.first[:-1], counts)
    chains = -(-counts // CHAIN)
    chain = np.repeat(np.cumsum(chains) - chains, counts) + place // CHAIN
    padded = np.zeros((int(chains.sum()), CHAIN, k), np.float32)
    padded[chain, place % CHAIN] = scores
    return _marginals(padded, model.transitions)[0][chain, place % CHAIN] if len(padded) else scores


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", spans: bool = False) -> DataFrame:
    """``docs``' ids with ``language`` and ``score``, the share of its words in that language.

    With ``spans`` also ``parts``: runs of words in one language, as ``language, start, stop``.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    part = "language: string, start: int, stop: int"
    schema = T.StructType([source.schema[id_col]])
    for field in T.StructType.fromDDL("language string, score double" + f", parts array<struct<{part}>>" * spans):
        schema.add(field)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("_text")):
                words = Words(data, offsets, LETTERED)
                found = _word_probabilities(words, model)
                sums = np.zeros((len(found) + 1, len(names)))
                np.cumsum(found, axis=0, out=sums[1:])
                shares = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(words.counts(), 1)[:, None]
                letters = np.append(0, np.cumsum(_ASCII_LETTER[data]))[offsets]
                unlettered = letters[1:] == letters[:-1]
                for i in np.flatnonzero(unlettered):
                    unlettered[i] = not any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
                best = shares.argmax(axis=1)
                columns = [batch.column(id_col).slice(row, len(best)),
                           pa.array(np.where(unlettered, "und", names[best]), pa.string()),
                           pa.array(np.where(unlettered, 0.0, np.clip(shares.max(axis=1), 0, 1)))]
                if spans:
                    columns.append(_parts(words, found.argmax(axis=1), names, unlettered))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(label, schema)


def _parts(words: Words, best: np.ndarray, names: np.ndarray, skipped: np.ndarray) -> pa.Array:
    out = []
    for a, b, skip in zip(words.first, words.first[1:], skipped):
        turns = np.flatnonzero(best[a + 1 : b] != best[a : b - 1]) + 1 if b > a else []
        bounds = [0, *map(int, turns), int(b - a)]
        out.append([] if skip or a == b else [{"language": names[best[a + i]], "start": i, "stop": j} for i, j in zip(bounds, bounds[1:])])
    return pa.array(out, pa.list_(pa.struct([("language", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))
