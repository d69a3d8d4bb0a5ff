"""Licence notices in documents by a trained paragraph classifier, confirmed by templates.

Lines, and overlapping runs of words that cover each longer paragraph across its
line breaks, are scored by a multinomial logistic regression on hashed
single words and word pairs. It is trained on variations of short notices of each licence
family, on notices of made-up licences for the class ``unknown``, and on a bounded
sample of ordinary lines for the class of no licence. The probability a line must reach is
set on held-out ordinary lines. The family is the most probable one. It is reported only if
the paragraph holds, at that place, most of the word pairs of one of its notices and the name
with its version and variant; a licence-like passage that fails that is ``unknown``.

Every line of every text is classified. A null or empty text has no notices.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.samples import sample_rows
from cardlake.llm.words import LETTERED, Words, text_blocks, window_hashes

#: Short notices as the licences themselves or their users state them.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Released under the Apache 2.0 license"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GPL version 3", "free software under the terms of the GNU General Public License, version 3"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["All rights reserved"],
}
#: Names with version and variant: a family is confirmed where all phrases of one entry stand.
NAMES = {
    "Apache-2.0": [["apache license version 2 0"], ["apache license 2 0"], ["apache 2 0"]],
    "BSD-3-Clause": [["bsd 3 clause"], ["redistribution and use in source and binary forms"]],
    "CC-BY-4.0": [["cc by 4 0"], ["commons attribution 4 0"]],
    "CC-BY-NC-4.0": [["cc by nc 4 0"], ["commons attribution noncommercial 4 0"]],
    "GPL-3.0": [["gnu general public license", "version 3"], ["gpl version 3"]],
    "MIT": [["mit license"], ["permission is hereby granted free of charge"]],
    "MPL-2.0": [["mozilla public license v 2 0"], ["mozilla public license version 2 0"]],
    "proprietary": [["all rights reserved"]],
}
CLASSES = ["none", "unknown", *NOTICES]
#: Ordinary documents sampled for training, and characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 1500, 2000
#: Ordinary held-out lines that may pass the threshold.
FALSE_SHARE = 1e-3
#: Log odds for no licence before any word is read, so that unseen words alone are no notice.
PRIOR = 4.0
#: Share of a notice's word pairs that confirms it.
CONFIRMED = 0.8
#: Words of a run in a paragraph, words from one run to the next, and words read around a find.
RUN, STEP, AROUND = 16, 4, 60
_SLOTS = 1 << 15


@dataclass
class LicenceModel:
    weights: np.ndarray  # slots by classes
    bias: np.ndarray
    threshold: float


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, each line's first word, and the line number of each word counted over the block."""
    words = Words(data, offsets, LETTERED)
    owner = np.repeat(np.arange(len(offsets) - 1), words.counts())
    line = np.cumsum(data == ord("\n"))[words.starts] + owner if len(words.starts) else owner
    return words, np.flatnonzero(np.append(True, line[1:] != line[:-1])[: len(line)]), line


def _slots(words: Words, starts: np.ndarray) -> np.ndarray:
    """Weight slots of each word and of its pair with the word before; a line's first word stands twice."""
    pair = np.append(words.hashes[:1], window_hashes(words.hashes, 2)) if len(words.hashes) else words.hashes
    pair[starts] = words.hashes[starts]
    return (np.stack([words.hashes, pair], axis=1) % np.uint64(_SLOTS)).astype(np.int64)


def _probabilities(model: LicenceModel, slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class probabilities of each line."""
    if not len(starts):
        return np.zeros((0, len(CLASSES)))
    sums = np.add.reduceat(model.weights[slots[:, 0]] + model.weights[slots[:, 1]], starts, axis=0)
    scores = sums / np.sqrt(np.diff(np.append(starts, len(slots))))[:, None] + model.bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _units(words: Words, owner: np.ndarray, line: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end word of all lines, then of the runs in longer lines and across line breaks; and the first word of each word's paragraph."""
    n = len(line)
    new = np.append(True, (line[1:] > line[:-1] + 1) | (owner[1:] != owner[:-1]))[:n]
    first = np.flatnonzero(new)
    paragraph = np.repeat(first, np.diff(np.append(first, n)))
    end = np.repeat(np.append(first[1:], n)[: len(first)], np.diff(np.append(first, n)))
    place = np.arange(n) - paragraph
    runs = np.flatnonzero((place % STEP == 0) & ((place == 0) | (np.arange(n) + RUN - STEP < end)))
    stops = np.minimum(runs + RUN, end[runs])
    more = (line[runs] != line[stops - 1]) | (stops - runs == RUN)
    return np.append(starts, runs[more]), np.append(np.append(starts[1:], n)[: len(starts)], stops[more]), paragraph


def _unit_probabilities(model: LicenceModel, words: Words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Class probabilities of any runs of words, from running sums."""
    slots = _slots(words, np.zeros(0, int))
    single, pair = model.weights[slots[:, 0]], model.weights[slots[:, 1]]
    sums = np.zeros((len(slots) + 1, len(CLASSES)))
    np.cumsum(single + pair, axis=0, out=sums[1:])
    scores = (sums[end] - sums[first] - pair[first] + single[first]) / np.sqrt(end - first)[:, None] + model.bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _examples(ordinary: list[str], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Training lines: varied notices, notices of invented licences, and ordinary lines."""
    pick = lambda k: " ".join(ordinary[rng.integers(len(ordinary))].split()[:k]) if ordinary else ""
    lines, labels = list(ordinary), [0] * len(ordinary)
    for _ in range(120):
        for label, (_, notices) in enumerate(NOTICES.items(), 2):
            words = notices[rng.integers(len(notices))].split()
            if len(words) > 6 and rng.random() < 0.5:
                words.pop(rng.integers(len(words)))
            lines.append(" ".join([pick(rng.integers(0, 3)), *words, pick(rng.integers(0, 4))]))
            labels.append(label)
        name = pick(1) or "own"
        lines += [f"Licensed under the {name} License, version {rng.integers(1, 9)}", f"Released under the {name} licence",
                  f"This work may be used under the terms of the {name} license"]
        labels += [1] * 3
    return lines, np.array(labels)


def fit(docs: DataFrame, text_col: str = "text", seed: int = 1) -> LicenceModel:
    """Train on the notices and on lines of a bounded random sample of ``docs``."""
    text = F.col(text_col).cast("string")
    start = F.pmod(F.xxhash64("t"), F.greatest(F.char_length("t") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    rows = sample_rows(docs.where(text != "").select(text.alias("t")), SAMPLE_DOCS).select(F.substring("t", start, F.lit(SAMPLE_CHARS)).alias("t")).collect()
    lines = [line for r in rows for line in r["t"].split("\n") if line.strip()]
    ordinary = [x for x in dict.fromkeys(lines) if not any(_holds(x, n) >= 0.5 for ns in NOTICES.values() for n in ns)]
    rng = np.random.default_rng(seed)
    held, ordinary = ordinary[::4], [x for i, x in enumerate(ordinary) if i % 4]
    lines, labels = _examples(ordinary, rng)
    model = LicenceModel(np.zeros((_SLOTS, len(CLASSES)), np.float32), np.zeros(len(CLASSES)), 0.5)
    model.bias[0] = PRIOR
    joined = pa.array([x.replace("\n", " ") if x.split() else "-" for x in lines])
    examples = []
    for row, data, offsets in text_blocks(joined):
        words, _, _ = _lines(data, offsets)
        slots = _slots(words, words.first[:-1][words.counts() > 0])
        examples += [slots[a:b] for a, b in zip(words.first, words.first[1:])]
    seen = np.full(model.weights.shape, 0.01, np.float32)
    for _ in range(4):
        for batch in np.array_split(rng.permutation(len(examples)), max(1, len(examples) // 64)):
            batch = [i for i in batch if len(examples[i])]
            if not batch:
                continue
            sizes = np.array([len(examples[i]) for i in batch])
            slots, starts = np.concatenate([examples[i] for i in batch]), np.cumsum(sizes) - sizes
            error = np.eye(len(CLASSES))[labels[batch]] - _probabilities(model, slots, starts)
            slope = np.repeat(np.repeat(error / np.sqrt(sizes)[:, None], sizes, axis=0), 2, axis=0)
            rows_, where = np.unique(slots.ravel(), return_inverse=True)
            total = np.stack([np.bincount(where, column, len(rows_)) for column in slope.T], axis=1)
            seen[rows_] += total**2
            model.weights[rows_] += 0.3 * total / np.sqrt(seen[rows_])
            model.bias += 0.02 * error.sum(axis=0)
    like = [0.0]
    for _, data, offsets in text_blocks(pa.array(["\n".join(held)], pa.string())):
        words, starts, line = _lines(data, offsets)
        first, end, _ = _units(words, np.zeros(len(line), int), line, starts)
        like += list(1 - _unit_probabilities(model, words, first, end)[:, 0])
    model.threshold = float(max(0.5, np.quantile(like, 1 - FALSE_SHARE)))
    return model


def _pairs(text: str) -> set[tuple[str, str]]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return set(zip(words, words[1:]))


def _holds(line: str, notice: str) -> float:
    """Share of the notice's word pairs that stand in the line."""
    wanted = _pairs(notice)
    return len(wanted & _pairs(line)) / len(wanted)


def _place(tokens: list[str], a: int, b: int, family: str) -> tuple[bool, float, int, int]:
    """Whether a notice of ``family`` that touches ``tokens[a:b]`` is confirmed, its share of word pairs, and where it stands."""
    best = (False, 0.0, 0, a, b)
    pairs = list(zip(tokens, tokens[1:]))
    for notice in NOTICES[family]:
        wanted = _pairs(notice)
        hits = [k for k, pair in enumerate(pairs) if pair in wanted]
        for width in (len(wanted) + 3, 3 * len(wanted) + 12):  # as it stands, or with words put in between
            for at, start in enumerate(hits):
                inside = hits[at : bisect_left(hits, start + width)]
                stop = inside[-1] + 2
                if start < b and stop > a:
                    share = len({pairs[k] for k in inside}) / len(wanted)
                    text = f" {' '.join(tokens[start:stop])} "
                    named = any(all(f" {phrase} " in text for phrase in name) for name in NAMES[family])
                    best = max(best, (named and share >= CONFIRMED, share, start - stop, start, stop))
    return best[0], best[1], best[3], best[4]


def _notices(words: Words, data: np.ndarray, line: np.ndarray, paragraph: np.ndarray, first: np.ndarray, end: np.ndarray,
             like: np.ndarray, n_lines: int) -> Iterator[tuple[int, str, float, float]]:
    """First word, family, probability and match of each notice; ``n_lines`` of the units are lines, the others runs.

    Of finds that overlap, a confirmed one counts before others, and a line before a run.
    A run inside one line counts only if confirmed: ordinary long lines have too many runs.
    """
    found = []
    for k, (a, b) in enumerate(zip(first.tolist(), end.tolist())):
        low, high = max(int(paragraph[a]), a - AROUND), min(len(line), b + AROUND)
        high = low + int(np.searchsorted(paragraph[low:high], paragraph[a], side="right"))
        tokens = ["".join(filter(str.isalnum, data[s:e].tobytes().decode().lower())) for s, e in zip(words.starts[low:high], words.ends[low:high])]
        family = CLASSES[2 + int(like[k, 2:].argmax())]
        sure, match, start, stop = _place(tokens, a - low, b - low, family)
        if not sure and k >= n_lines and line[a] == line[b - 1]:
            continue
        start, stop = (low + start, low + stop) if sure else (a, b)
        found.append((not sure, k >= n_lines, like[k, 0], start, stop, family if sure else "unknown", match))
    taken = np.zeros(len(line), bool)
    for _, _, none, start, stop, family, match in sorted(found):
        if not taken[start:stop].any():
            taken[start:stop] = True
            yield start, family, float(1 - none), match


def scan(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document its ``notices``: ``line`` number, ``family`` or ``unknown``, ``probability``, ``match`` with the nearest notice."""
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = T.StructType([source.schema[id_col]])
    schema.add(T.StructType.fromDDL("notices array<struct<line: int, family: string, probability: double, match: double>>")[0])
    notice = pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("match", pa.float64())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("_text")):
                words, starts, line = _lines(data, offsets)
                found: list[list[dict]] = [[] for _ in offsets[1:]]
                if len(starts):
                    owner = np.repeat(np.arange(len(found)), words.counts())
                    first, end, paragraph = _units(words, owner, line, starts)
                    like = _unit_probabilities(model, words, first, end)
                    hits = np.flatnonzero(1 - like[:, 0] >= model.threshold)
                    lines = int(np.searchsorted(hits, len(starts)))
                    for at, family, probability, match in sorted(_notices(words, data, line, paragraph, first[hits], end[hits], like[hits], lines)):
                        before = data[offsets[owner[at]] : words.starts[at]]
                        found[owner[at]].append({"line": int((before == ord("\n")).sum()), "family": family,
                                                 "probability": probability, "match": match})
                yield pa.RecordBatch.from_arrays([batch.column(id_col).slice(row, len(found)), pa.array(found, pa.list_(notice))],
                                                 names=schema.names)

    return source.mapInArrow(run, schema)
