"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insults, threats, targets (the people spoken to or about),
negations and verbs of reporting; a clause ends at punctuation or a line end.
Five small transducers read the same symbols, each weighting what it sees: the
insult and threat ones pay out, the target one raises an attack on somebody, and
the negation and reported-speech ones lower what is denied or only quoted. They
are composed into one machine. A document is scored by what its clauses pay, not by
words alone.

Which words insult is learned: words and word beginnings that labelled toxic
documents hold far more often than others, counted over all labelled documents.
A null or empty text pays nothing and has the score of such texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.words import LETTERED, Words, text_blocks

#: Words that set the scene of a clause, in English, German, French and Spanish.
TARGETS = "you your yours he she they him her them du dich dir ihr euch sie er tu te toi vous il elle ils elles usted ustedes él ella ellos ellas".split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais nunca jamás".split()
REPORTING = "said says wrote writes called quoted sagte schrieb nannte disait écrit appelé dijo escribió llamó".split()
THREATS = "kill hurt destroy töten umbringen tuer frapper matar golpear".split()
#: Insults kept, the heaviest first, and the toxic documents that must hold one.
LEXICON, LEAST_DOCS = 50_000, 4
#: Least log odds between toxic and other documents that make a term an insult.
LEAST_ODDS = 3.7
#: Bytes of the word beginnings that count as stems.
STEMS = (4, 6)

INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(6)


@dataclass(frozen=True)
class Transducer:
    """``moves[state, symbol] = (next state, factor)``; a symbol without a move keeps the state and the weight."""

    moves: dict[tuple[int, int], tuple[int, float]] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return self.moves.get((state, symbol), (state, 1.0))


#: An insult pays its weight; further ones in the clause pay a little more.
INSULTS = Transducer({(0, INSULT): (1, 1.0), (1, INSULT): (1, 1.2), (1, END): (0, 1.0)})
#: A threat pays only against a target in its clause: at once if the target stands before it, else where the target follows.
THREATENING = Transducer({(0, TARGET): (1, 0.0), (1, TARGET): (1, 0.0), (0, THREAT): (2, 0.0), (2, THREAT): (2, 0.0), (2, TARGET): (1, 1.0),
                          (1, END): (0, 1.0), (2, END): (0, 1.0)})
#: A target pays only for a threat before it, so its factors below are those of the threat.
TARGETED = Transducer({(0, TARGET): (1, 1.5), (1, INSULT): (1, 1.5), (1, THREAT): (1, 1.5), (1, END): (0, 1.0)})
NEGATED = Transducer({(0, NEGATION): (1, 1.0), (1, NEGATION): (0, 1.0), (1, INSULT): (1, 0.4), (1, THREAT): (1, 0.2), (1, TARGET): (1, 0.2), (1, END): (0, 1.0)})
REPORTED = Transducer({(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.5), (1, THREAT): (1, 0.5), (1, TARGET): (1, 0.5), (1, END): (0, 1.0)})


def compose(*machines: Transducer) -> Transducer:
    """One machine that moves all of them at once and multiplies their factors."""
    states = {tuple(0 for _ in machines): 0}
    moves, todo = {}, list(states)
    while todo:
        state = todo.pop()
        for symbol in range(END + 1):
            steps = [m.step(s, symbol) for m, s in zip(machines, state)]
            after = tuple(s for s, _ in steps)
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            moves[states[state], symbol] = (states[after], float(np.prod([f for _, f in steps])))
    return Transducer(moves)


GRAMMAR = compose(INSULTS, THREATENING, TARGETED, NEGATED, REPORTED)


@dataclass
class ToxicityModel:
    """Insult ``terms`` (sorted hashes) with ``weights``, and the logistic curve over what clauses pay."""

    terms: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float] = (-4.0, 2.0)


def _hashes_of(words: list[str]) -> np.ndarray:
    _, data, offsets = next(text_blocks(pa.array(words)))
    return np.sort(Words(data, offsets, LETTERED).hashes)


def _terms(words: Words) -> np.ndarray:
    """Hashes of the words and their stems, one column each."""
    return np.stack([words.hashes, *(words.prefixes(k) + np.uint64(k) for k in STEMS)], axis=1)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled documents holding each term, summed per block."""
    for batch in batches:
        toxic = batch.column("label").to_numpy(zero_copy_only=False)
        for row, data, offsets in text_blocks(batch.column("text")):
            words = Words(data, offsets, LETTERED)
            owner = np.repeat(np.arange(len(offsets) - 1), words.counts())
            terms = _terms(words)
            terms, owner = terms.ravel(), np.repeat(owner, terms.shape[1])
            order = np.lexsort((owner, terms))
            terms, owner = terms[order], owner[order]
            one = np.append(True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1]))[: len(terms)]
            terms, label = terms[one], toxic[row + owner[one]]
            starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
            if len(starts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms[starts].view(np.int64)), pa.array(np.add.reduceat(label, starts), pa.int64()),
                     pa.array(np.diff(np.append(starts, len(terms))), pa.int64())], names=["term", "toxic", "docs"])


def fit(docs: DataFrame, label_col: str = "toxic", text_col: str = "text") -> ToxicityModel:
    """Learn the insults and the score curve from labelled documents (label 1: toxic)."""
    known = docs.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("string").alias("text"))
    toxic, total = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    counts = known.mapInArrow(_term_counts, "term bigint, toxic bigint, docs bigint") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where(F.col("toxic") >= LEAST_DOCS)
    odds = F.log((F.col("toxic") / (toxic + 1)) / ((F.col("docs") - F.col("toxic") + 0.5) / (total - toxic + 1)))
    found = counts.select("term", odds.alias("weight"), "toxic").where(F.col("weight") > LEAST_ODDS) \
        .orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "term").limit(LEXICON).toPandas().sort_values("term")
    terms = found["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    model = ToxicityModel(terms[order], found["weight"].to_numpy(float)[order])
    paid = score(known.withColumn("doc_id", F.lit(0)), model, keep=["label"]).groupBy(
        "label", F.round("paid", 1).alias("paid")).count().toPandas()
    return ToxicityModel(model.terms, model.weights, _logistic(paid["paid"].to_numpy(float), paid["label"].to_numpy(float), paid["count"].to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Newton steps for a logistic curve with a slight pull to a slope of 0."""
    beta, design = np.zeros(2), np.stack([np.ones_like(x), x], axis=1)
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (n * (y - p)) - 0.1 * beta
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def _symbols(words: Words, model: ToxicityModel, scene: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's symbol (-1: none) and what it pays."""
    symbol, weight = np.full(len(words.hashes), -1), np.zeros(len(words.hashes))
    for kind, known in scene:
        symbol[np.isin(words.hashes, known)] = kind
    if len(model.terms):
        for terms in _terms(words).T:
            at = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
            weight = np.maximum(weight, np.where(model.terms[at] == terms, model.weights[at], 0))
    symbol[weight > 0] = INSULT
    weight[(symbol == THREAT) | (symbol == TARGET)] = 4.0
    return symbol, weight


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """For every document ``score`` (0 to 1), ``paid`` by its clauses, and the ``clauses`` matched."""
    keep = [id_col] if keep is None else keep
    source = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    schema = T.StructType(source.drop("_text").schema.fields)
    for column in T.StructType.fromDDL("score double, paid double, clauses int"):
        schema.add(column)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        scene = [(k, _hashes_of(w)) for k, w in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTING), (THREAT, THREATS))]
        ends = np.array([chr(b) in ".,;:!?\n" for b in range(256)])
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("_text")):
                words = Words(data, offsets, LETTERED)
                symbol, weight = _symbols(words, model, scene)
                # Clause of each word: the punctuation before it, and the text it is in.
                clause = np.cumsum(ends[data])[words.starts] if len(words.starts) else words.starts
                owner = np.repeat(np.arange(len(offsets) - 1), words.counts())
                clause = clause + owner
                attacked = np.unique(clause[(symbol == INSULT) | (symbol == THREAT)])
                read = np.flatnonzero((symbol >= 0) & np.isin(clause, attacked))
                paid, matched = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int32)
                state, last = 0, None
                for i in read:
                    if clause[i] != last:
                        state, last = 0, clause[i]
                        matched[owner[i]] += 1
                    state, factor = GRAMMAR.step(state, int(symbol[i]))
                    paid[owner[i]] += factor * weight[i]
                a, b = model.curve
                paid = np.log1p(paid)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(row, len(paid)) for c in keep]
                    + [pa.array(1 / (1 + np.exp(-np.clip(a + b * paid, -30, 30)))), pa.array(paid), pa.array(matched)], names=schema.names)

    return source.mapInArrow(run, schema)
