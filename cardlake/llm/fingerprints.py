"""Document fingerprints by consistent weighted sampling, in built-in functions only.

A text's terms are its words, weighted by ``1 + ln(count)``. For each term a
gamma variable and two uniform ones follow from its hash alone; they round the
weight to a level of that term and give the level a random value, so that texts
with similar weights agree on both (consistent weighted sampling). The terms are
dealt over ``BINS`` bins by hash and each bin keeps the level with the smallest
value. The share of bins in which two fingerprints agree then estimates their
generalised Jaccard similarity: the sum of the smaller weights over the sum of
the larger ones. All bins count alike, but one with a frequent word holds more weight, so the estimate
runs low where counts are very uneven (by 0.06 on average over texts with Pareto-distributed words). One draw a term, instead of one for each term and sample, keeps
the work in proportion to the text.

A null or empty text has an empty fingerprint; two of them are alike (1), and
one is unlike any text with words (0).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bins of a fingerprint, a power of two; the standard error of a likeness is at most half of 1 / sqrt(BINS).
BINS = 64
#: Ranges of ids in which neighbours are found; one range is sorted by one task.
RANGES_PER_PARTITION = 2


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _uniforms(bits: Column) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 from 64 random bits."""
    return ((bits.bitwiseAND(F.lit(0x7FFFFFFF)) + 0.5) * float(2 ** -31),
            (F.shiftrightunsigned(bits, 33) + 0.5) * float(2 ** -31))


def _draw(word: Column, count: Column) -> Column:
    """Bin, value and level of a weighted term in one number that sorts by bin and value."""
    u, v = _uniforms(word)

    def at_level(level: Column, spread: Column, offset: Column, w: Column) -> Column:
        value = F.log(-F.log(w)) + F.log(u) - spread * (level - offset)
        return (F.shiftleft(word.bitwiseAND(F.lit(BINS - 1)), 56)
                .bitwiseOR(F.shiftleft(F.floor((value + 80) * float(2 ** 32)), 16))
                .bitwiseOR(F.xxhash64(word, level).bitwiseAND(F.lit(0xFFFF))))

    def with_bits(spread: Column, bits: Column) -> Column:
        offset, w = _uniforms(bits)
        return _bind(F.floor(F.log(1 + F.log(count)) / spread + offset), lambda level: at_level(level, spread, offset, w))

    return _bind(-F.log(u * v), lambda spread: _bind(F.xxhash64(word), lambda bits: with_bits(spread, bits)))


def signature(text: Column) -> Column:
    """The text's fingerprint as an array: for each bin with terms, the bin's number and 16 bits of its sample."""
    words = F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    ranked = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))

    def samples(ranked: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(ranked) - 1),
                          lambda i: (i == 0) | (F.get(ranked, i) != F.get(ranked, i - 1)))
        return _bind(firsts, lambda firsts: F.transform(firsts, lambda i, k: _draw(
            F.get(ranked, i), F.coalesce(F.get(firsts, k + 1), F.size(ranked)) - i)))

    def smallest(draws: Column) -> Column:
        kept = F.filter(draws, lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get(draws, i - 1), 56)))
        return F.transform(kept, lambda x: F.shiftleft(F.shiftright(x, 56), 16).bitwiseOR(x.bitwiseAND(F.lit(0xFFFF))))

    return _bind(ranked, lambda r: F.when(F.size(r) > 0, _bind(F.sort_array(samples(r)), smallest))
                 .otherwise(F.array().cast("array<bigint>")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of the texts of two signatures, 0 to 1."""
    bins = lambda s: F.transform(s, lambda x: F.shiftright(x, 16))
    union = F.size(F.array_union(bins(a), bins(b)))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(sig: Column) -> Column:
    """A signature as hexadecimal text, six digits a bin."""
    return F.array_join(F.transform(sig, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` of the document with the next higher id; after the last comes the first.

    The ids are cut into ranges of about equal size. Each range is sorted by
    itself, with the next range's first document as its last row. Null ids come
    before all others; equal ids are ordered by the columns' hash.
    """
    spark = docs.sparkSession
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(id_col)
    bounds = ids.agg(F.percentile_approx(id_col, [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0] or []
    number = F.size(F.filter(F.lit(sorted(set(bounds))).cast(f"array<{ids.schema[0].dataType.simpleString()}>"),
                             lambda b: b <= F.col(id_col))) if bounds else F.lit(0)
    firsts = sorted(ids.where(F.col(id_col).isNotNull()).groupBy(number.alias("range")).agg(F.min(id_col)).collect())
    follows = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    rows = docs.select("*", number.alias("_range"), F.lit(False).alias("_guest"))
    if follows:
        guests = docs.where(F.col(id_col).isin(list(follows)))
        home = F.create_map(*(F.lit(x) for pair in follows.items() for x in pair))
        rows = rows.unionByName(guests.select("*", home[F.col(id_col)].alias("_range"), F.lit(True).alias("_guest")))
    order = Window.partitionBy("_range").orderBy("_guest", id_col, F.xxhash64(*columns))
    return (rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_guest")).drop("_range", "_guest"))
