"""Type-2 history of a dimension, replayed over many nightly runs in one job.

A nightly run changes a key's history from three facts about that key and day:
whether the key is listed, whether its change is extracted (and at what
stamp), and whether it is missing on the next run day. Every key therefore
carries at most one record per run day, so its whole life fits in a small
array. We group the records by key once, sort them by day and replay the
nightly rules with Spark's ``aggregate`` higher-order function (JVM-side, no
Python). The result is the ordered list of versions each key has gained, with
the day each version was opened. From it we derive

* the history as stored after any run ``D`` (versions opened on or before
  ``D``; a version ends one day before the next one starts), and
* as-of lookup intervals, valid for a range of runs, so that a transaction can
  be matched with an equi-join on the key plus range conditions.

Rules of a run day ``d`` (``OPEN`` is 5999-12-01):

* ``source`` (accounts, cards, clients): an extracted change stamped ``c``
  opens a version from ``c`` unless the open version starts at or after ``c``.
* ``snapshot`` (terminals): a key seen for the first time opens a version
  from ``d`` + 1 day; later changes and returns are ignored.
* ``tracked`` (terminals with change tracking): as ``snapshot``, and a listed
  key whose open version is a tombstone or has other attributes opens a new
  version from ``d`` + 1 day.
* In every mode, a key whose open version is live and that is missing on the
  next run day ``a`` gets a tombstone copy from ``a`` (deleted_flg 1).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.columns import one_day, open_ts

LIVE, DEAD, NONE = 1, 2, 0


def day_table(per_day: DataFrame, day_col: str = "d") -> DataFrame:
    """Add ``next_run`` (the following run day) to a table with one row per run day."""
    w = Window.orderBy(day_col)
    return per_day.withColumn("next_run", F.lead(day_col).over(w))


def with_gaps(records: DataFrame, key: str) -> DataFrame:
    """Add ``gap``: the next run day as a timestamp when the key is missing on it.

    ``records`` has one row per key and listed day ``d`` and carries
    ``next_run``. A key has at most one record per run day, so the window
    over a key is bounded by the calendar.
    """
    w = Window.partitionBy(key).orderBy("d")
    recs = records.withColumn("_next_listed", F.lead("d").over(w))
    missing = F.col("next_run").isNotNull() & (
        F.col("_next_listed").isNull() | (F.col("_next_listed") > F.col("next_run")))
    return recs.withColumn("gap", F.when(missing, F.col("next_run").cast("timestamp_ntz"))) \
        .drop("next_run", "_next_listed")


def _same_attrs(a: Column, b: Column, names: list[str]) -> Column:
    out = F.lit(True)
    for n in names:
        out = out & a[n].eqNullSafe(b[n])
    return out


def fold_versions(records: DataFrame, key: str, attr_names: list[str], mode: str) -> DataFrame:
    """Replay the nightly rules for every key; one row per key with its ``versions``.

    ``records`` columns: key, ``d`` (run day, date), ``taken`` (bool), ``c``
    (change stamp), ``gap`` (timestamp or null) and the attribute columns.
    Each version is ``struct(efrom, flag, opened, attrs)`` in the order opened.
    """
    attrs_type = T.StructType([records.schema[n] for n in attr_names])
    version_type = T.StructType([
        T.StructField("efrom", T.TimestampNTZType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("opened", T.DateType()),
        T.StructField("attrs", attrs_type),
    ])
    rec = F.struct(
        F.col("d"), F.col("taken").cast("boolean").alias("taken"),
        F.col("c").cast("timestamp_ntz").alias("c"), F.col("gap"),
        F.struct(*[F.col(n) for n in attr_names]).alias("attrs"),
    )
    grouped = records.groupBy(key).agg(F.array_sort(F.collect_list(rec)).alias("recs"))

    init = F.struct(
        F.lit(NONE).alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("open_from"),
        F.lit(None).cast(attrs_type).alias("attrs"),
        F.array().cast(T.ArrayType(version_type)).alias("out"),
    )

    def state(status, open_from, attrs, out):
        return F.struct(status.alias("status"), open_from.alias("open_from"),
                        attrs.alias("attrs"), out.alias("out"))

    def version(efrom, flag, opened, attrs):
        return F.struct(efrom.cast("timestamp_ntz").alias("efrom"), F.lit(flag).alias("flag"),
                        opened.alias("opened"), attrs.alias("attrs"))

    def step(acc, r):
        if mode == "source":
            opens = r["taken"] & ((acc["status"] == NONE) | (r["c"] > acc["open_from"]))
            new_from = r["c"]
        elif mode == "snapshot":
            opens = acc["status"] == NONE
            new_from = r["d"].cast("timestamp_ntz") + one_day()
        elif mode == "tracked":
            opens = ((acc["status"] != LIVE)
                     | ~_same_attrs(acc["attrs"], r["attrs"], attr_names))
            new_from = r["d"].cast("timestamp_ntz") + one_day()
        else:
            raise ValueError(mode)
        opened = state(F.lit(LIVE), new_from, r["attrs"],
                       F.concat(acc["out"], F.array(version(new_from, 0, r["d"], r["attrs"]))))
        s1 = F.when(F.coalesce(opens, F.lit(False)), opened).otherwise(acc)
        tomb = r["gap"].isNotNull() & (s1["status"] == LIVE)
        died = state(F.lit(DEAD), r["gap"], s1["attrs"],
                     F.concat(s1["out"], F.array(version(r["gap"], 1, F.to_date(r["gap"]),
                                                         s1["attrs"]))))
        return F.when(tomb, died).otherwise(s1)

    folded = F.aggregate("recs", init, step)
    return grouped.select(key, folded["out"].alias("versions"))


def _upto(versions: Column, through: dt.date | None) -> Column:
    if through is None:
        return versions
    return F.filter(versions, lambda v: v["opened"] <= F.lit(through))


def history_rows(folded: DataFrame, key: str, attr_names: list[str],
                 through: dt.date | None = None, keep_opened: bool = False) -> DataFrame:
    """The stored history after run ``through`` (all runs when None): one row per version."""
    vs = _upto(F.col("versions"), through)

    def close(v, i):
        nxt = F.try_element_at(vs, i + 2)
        end = F.coalesce(nxt["efrom"] - one_day(), open_ts())
        return F.struct(v["efrom"].alias("efrom"), end.alias("eto"), v["flag"].alias("flag"),
                        v["opened"].alias("opened"), nxt["opened"].alias("next_opened"),
                        v["attrs"].alias("attrs"))

    rows = folded.select(key, F.explode(F.transform(vs, close)).alias("v"))
    cols = [F.col(key)] + [F.col("v.attrs")[n].alias(n) for n in attr_names] + [
        F.col("v.efrom").alias("effective_from"),
        F.col("v.eto").alias("effective_to"),
        F.col("v.flag").alias("deleted_flg"),
    ]
    if keep_opened:
        cols += [F.col("v.opened").alias("opened_on"), F.col("v.next_opened").alias("next_opened")]
    return rows.select(*cols)


def asof_intervals(folded: DataFrame, key: str, attr_names: list[str],
                   through: dt.date | None = None, per_run: bool = False) -> DataFrame:
    """Lookup intervals: which version is in effect at a time, as seen after a run.

    The version in effect at ``t`` is the one with the latest start at or
    before ``t``, else the earliest; stored end dates are ignored (they leave
    gaps). Within the runs that know a version and its successor the version
    covers ``[iv_from, iv_to)``; ``iv_from`` is null for the first
    version (unbounded below) and ``iv_to`` null while it has no successor.
    With ``per_run`` every interval also carries the range of runs ``[d_lo,
    d_hi)`` it holds for; otherwise only the state after ``through`` (or after
    all runs) is returned. The versions known after a run are always the first
    ones of the list. They are nearly always in start order too; only a change
    stamped after the day on which its key vanished is followed by a version that
    starts earlier. The spans of such a key are laid out anew for every run that
    added a version. With ``per_run`` a key also gets one all-time span with null
    attributes for the runs before its first version, so its spans cover every
    (time, run) point.
    """
    vs = _upto(F.col("versions"), through)

    def by_start(known: Column, d_lo: Column, d_hi: Column) -> Column:
        """Spans of the ``known`` versions, for the runs from ``d_lo`` to before ``d_hi``."""
        def lay_out(ordered):
            return F.transform(ordered, lambda v, i: F.struct(
                v["efrom"].alias("efrom"), v["flag"].alias("flag"), v["opened"].alias("opened"),
                v["attrs"].alias("attrs"), F.when(i > 0, v["efrom"]).alias("iv_from"),
                F.get(ordered, i + 1)["efrom"].alias("iv_to"), d_lo.alias("d_lo"), d_hi.alias("d_hi")))
        return F.flatten(F.transform(F.array(F.array_sort(known)), lay_out))

    def spans(v, i):
        nxt = F.try_element_at(vs, i + 2)
        vfrom = F.when(i > 0, v["efrom"])
        base = dict(efrom=v["efrom"], flag=v["flag"], opened=v["opened"], attrs=v["attrs"],
                    iv_from=vfrom)

        def span(valid_to, d_lo, d_hi):
            fields = dict(base, iv_to=valid_to, d_lo=d_lo, d_hi=d_hi)
            return F.struct(*[c.alias(k) for k, c in fields.items()])

        no_ts = F.lit(None).cast("timestamp_ntz")
        no_day = F.lit(None).cast("date")
        alone = span(no_ts, v["opened"], nxt["opened"])
        followed = span(nxt["efrom"], nxt["opened"], no_day)
        return F.when(nxt.isNull(), F.array(alone)).otherwise(F.array(alone, followed))

    each_run = F.flatten(F.transform(F.sequence(F.lit(1), F.size(vs)), lambda n: by_start(
        F.slice(vs, F.lit(1), n), F.get(vs, n - 1)["opened"], F.get(vs, n)["opened"])))
    all_spans = F.when(F.array_sort(vs) == vs, F.flatten(F.transform(vs, spans))).otherwise(each_run)
    if per_run:
        # before its first version is known, a key has one all-time span with null attributes
        first = F.try_element_at(vs, F.lit(1))
        blank = F.struct(*[c.alias(k) for k, c in dict(
            efrom=F.lit(None).cast("timestamp_ntz"), flag=F.lit(None).cast("int"),
            opened=F.lit(None).cast("date"),
            attrs=F.lit(None).cast(folded.schema["versions"].dataType.elementType["attrs"].dataType),
            iv_from=F.lit(None).cast("timestamp_ntz"), iv_to=F.lit(None).cast("timestamp_ntz"),
            d_lo=F.lit(None).cast("date"), d_hi=first["opened"]).items()])
        all_spans = F.when(first.isNull(), all_spans).otherwise(F.concat(F.array(blank), all_spans))
    rows = folded.select(key, F.explode(all_spans).alias("s"))
    if not per_run:
        rows = rows.where(F.col("s.d_hi").isNull())
    cols = [F.col(key)] + [F.col("s.attrs")[n].alias(n) for n in attr_names] + [
        F.col("s.efrom").alias("effective_from"),
        F.col("s.flag").alias("deleted_flg"),
        F.col("s.iv_from").alias("iv_from"),
        F.col("s.iv_to").alias("iv_to"),
    ]
    if per_run:
        cols += [F.col("s.d_lo").alias("d_lo"), F.col("s.d_hi").alias("d_hi")]
    return rows.select(*cols)


def in_effect(time: Column, interval_from: Column, interval_to: Column) -> Column:
    """Range part of an as-of join condition."""
    return ((interval_from.isNull() | (time >= interval_from))
            & (interval_to.isNull() | (time < interval_to)))


def run_in_range(run: Column, d_lo: Column, d_hi: Column) -> Column:
    return (run >= d_lo) & (d_hi.isNull() | (run < d_hi))


def intervals_from_rows(rows: DataFrame, key: str) -> DataFrame:
    """Lookup intervals of a stored history table (one view: the table as it is).

    Versions of a key are ordered by start, a tombstone after a live version
    with the same start; the window over one key is as small as its history.
    """
    w = Window.partitionBy(key).orderBy("effective_from", "deleted_flg")
    return rows.select(
        "*",
        F.when(F.row_number().over(w) > 1, F.col("effective_from")).alias("iv_from"),
        F.lead("effective_from").over(w).alias("iv_to"),
        F.lit(None).cast("date").alias("d_lo"),
        F.lit(None).cast("date").alias("d_hi"),
    )
