"""Staging of the daily feeds: validation, quarantine, facts, incremental extracts.

These jobs turn the raw feed rows into the typed rows the nightly load stages,
and reproduce the load's high-water-mark decisions for every day in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.columns import (
    amount_is_valid,
    change_ts,
    day_start,
    parse_amount,
    parse_trans_date,
    tag_to_date,
)
from cardlake.operators.watermark import daily_marks, flag_newer, take_newer

FACT_COLUMNS = ["trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result",
                "terminal", "batch_date"]


def _typed_feed(txn_feed: DataFrame) -> DataFrame:
    return txn_feed.select(
        "*",
        parse_trans_date("transaction_date").alias("trans_date"),
        parse_amount("amount").alias("amt"),
        tag_to_date("file_name").alias("batch_date"),
    )


def transaction_feed_ingest(txn_feed: DataFrame) -> DataFrame:
    """Typed transactions: every valid feed line once per occurrence.

    A line is valid when its time is a real date-time written exactly as
    ``yyyy-MM-dd HH:mm:ss`` and its amount is digits with an optional decimal
    comma and one or two decimals. Other columns are copied unchanged.
    """
    typed = _typed_feed(txn_feed)
    valid = typed.where(F.col("trans_date").isNotNull() & F.col("amt").isNotNull())
    return valid.select(*FACT_COLUMNS)


def transaction_feed_quarantine(txn_feed: DataFrame) -> DataFrame:
    """Feed lines rejected by validation, with the reason (``bad_date`` first)."""
    typed = _typed_feed(txn_feed)
    reason = (F.when(F.col("trans_date").isNull(), F.lit("bad_date"))
              .when(~F.coalesce(amount_is_valid("amount"), F.lit(False)) | F.col("amt").isNull(),
                    F.lit("bad_amount")))
    return (typed.select("trans_id", "transaction_date", "amount", "file_name",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def transaction_fact(txn_feed: DataFrame, through: dt.date | None = None) -> DataFrame:
    """The append-only transaction fact after loading batch days up to ``through``."""
    rows = transaction_feed_ingest(txn_feed)
    if through is not None:
        rows = rows.where(F.col("batch_date") <= F.lit(through))
    return rows


def blacklist_increment(blacklist_feed: DataFrame) -> DataFrame:
    """Per workbook, the entries newer than the largest entry date taken before it."""
    rows = blacklist_feed.withColumn("batch_date", tag_to_date("file_name"))
    taken = take_newer(rows, "batch_date", F.col("entry_dt"))
    return taken.select("batch_date", "entry_dt", "passport_num")


def blacklist_fact(blacklist_feed: DataFrame, through: dt.date | None = None) -> DataFrame:
    """The append-only blacklist fact after loading workbooks up to ``through``."""
    rows = blacklist_increment(blacklist_feed)
    if through is not None:
        rows = rows.where(F.col("batch_date") <= F.lit(through))
    return rows.select("passport_num", "entry_dt", "batch_date")


# Column lists of the three source dumps as the change extracts deliver them.
SOURCE_SPECS = {
    "accounts": {
        "snap": "account_snap", "key": "account_num", "source_key": "account",
        "columns": ["account_num", "valid_to", "client", "create_dt", "update_dt"],
    },
    "cards": {
        "snap": "card_snap", "key": "card_num", "source_key": "card_num",
        "columns": ["card_num", "account_num", "create_dt", "update_dt"],
    },
    "clients": {
        "snap": "client_snap", "key": "client_id", "source_key": "client_id",
        "columns": ["client_id", "last_name", "first_name", "patronymic", "date_of_birth",
                    "passport_num", "passport_valid_to", "phone", "create_dt", "update_dt"],
    },
}


def conform_snapshot(snap: DataFrame, source: str) -> DataFrame:
    """Rename a dump's columns to warehouse names (``account`` becomes ``account_num``)."""
    if source in ("accounts", "cards"):
        return snap.withColumnRenamed("account", "account_num")
    return snap


def flagged_changes(snap: DataFrame, source: str) -> DataFrame:
    """Every dump row, renamed, with ``change_ts`` and whether the nightly extract takes it."""
    rows = conform_snapshot(snap, source).withColumn("change_ts", change_ts())
    return flag_newer(rows, "snapshot_dt", F.col("change_ts"))


def change_extract(snap: DataFrame, source: str) -> DataFrame:
    """Rows of each day's dump whose change stamp is above the mark of earlier days."""
    spec = SOURCE_SPECS[source]
    rows = conform_snapshot(snap, source).withColumn("change_ts", change_ts())
    taken = take_newer(rows, "snapshot_dt", F.col("change_ts"))
    return taken.select(F.col("snapshot_dt").alias("batch_date"), *spec["columns"])


def late_transactions(txn_feed: DataFrame) -> DataFrame:
    """Valid lines delivered in a later day's file than the day they happened."""
    rows = transaction_feed_ingest(txn_feed)
    day = F.to_date("trans_date")
    return (rows.where(day < F.col("batch_date"))
            .select("trans_id", "trans_date", "card_num", "batch_date",
                    F.datediff("batch_date", day).cast("int").alias("days_late")))


def duplicate_trans_ids(txn_feed: DataFrame) -> DataFrame:
    """Ids on more than one feed line: exact repeats versus conflicting versions."""
    version = F.struct("transaction_date", "amount", "card_num", "oper_type", "oper_result",
                       "terminal")
    agg = txn_feed.groupBy("trans_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct(version).alias("n_versions"),
    )
    return (agg.where(F.col("n_rows") > 1)
            .withColumn("kind", F.when(F.col("n_versions") == 1, "exact").otherwise("conflict")))


def batch_clock(txn_feed: DataFrame) -> DataFrame:
    """Per transaction file: batch time, the day before, archive tag, earliest valid time."""
    typed = _typed_feed(txn_feed)
    valid = F.col("trans_date").isNotNull() & F.col("amt").isNotNull()
    per_file = typed.groupBy("file_name").agg(
        F.min(F.when(valid, F.col("trans_date"))).alias("first_trans_date"),
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
    )
    batch_date = tag_to_date("file_name")
    return per_file.select(
        "file_name",
        batch_date.alias("batch_date"),
        day_start(batch_date).alias("batch_ts"),
        (day_start(batch_date) - F.expr("INTERVAL 1 DAY")).alias("prev_ts"),
        F.date_format(batch_date, "ddMMyyyy").alias("batch_tag"),
        "first_trans_date",
        "n_valid",
    )


FEED_NAMES = ["transactions", "blacklist", "accounts", "cards", "clients"]


def _run_days(*days: DataFrame) -> DataFrame:
    out = days[0]
    for d in days[1:]:
        out = out.unionByName(d)
    return out.distinct().where(F.col("batch_date").isNotNull())


def watermark_advance(txn_feed: DataFrame, blacklist_feed: DataFrame, account_snap: DataFrame,
                      card_snap: DataFrame, client_snap: DataFrame) -> DataFrame:
    """Each feed's high-water mark after every nightly run (never falls)."""
    facts = transaction_feed_ingest(txn_feed).select("batch_date", F.col("trans_date").alias("v"))
    bl = blacklist_increment(blacklist_feed).select(
        "batch_date", F.col("entry_dt").cast("timestamp_ntz").alias("v"))
    maxima = [
        facts.groupBy("batch_date").agg(F.max("v").alias("v")).withColumn("feed", F.lit("transactions")),
        bl.groupBy("batch_date").agg(F.max("v").alias("v")).withColumn("feed", F.lit("blacklist")),
    ]
    for feed, snap in (("accounts", account_snap), ("cards", card_snap), ("clients", client_snap)):
        marks = daily_marks(snap, "snapshot_dt", change_ts())
        maxima.append(marks.select(F.col("snapshot_dt").alias("batch_date"),
                                   F.col("mark_after").alias("v"), F.lit(feed).alias("feed")))
    days = _run_days(
        txn_feed.select(tag_to_date("file_name").alias("batch_date")),
        blacklist_feed.select(tag_to_date("file_name").alias("batch_date")),
        account_snap.select(F.col("snapshot_dt").alias("batch_date")),
        card_snap.select(F.col("snapshot_dt").alias("batch_date")),
        client_snap.select(F.col("snapshot_dt").alias("batch_date")),
    )
    grid = days.select("batch_date", F.explode(F.array(*[F.lit(f) for f in FEED_NAMES])).alias("feed"))
    all_max = maxima[0]
    for m in maxima[1:]:
        all_max = all_max.unionByName(m)
    upto = Window.partitionBy("feed").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(all_max, ["batch_date", "feed"], "left")
            .select("batch_date", "feed", F.max("v").over(upto).alias("last_update_dt")))


def batch_counts(txn_feed: DataFrame, terminal_feed: DataFrame, blacklist_feed: DataFrame,
                 account_snap: DataFrame, card_snap: DataFrame, client_snap: DataFrame) -> DataFrame:
    """Rows staged per feed by every nightly run, zero when a feed staged nothing."""
    typed = _typed_feed(txn_feed)
    valid = F.col("trans_date").isNotNull() & F.col("amt").isNotNull()
    txn_counts = typed.groupBy("batch_date").agg(
        F.count(F.when(valid, F.lit(1))).alias("transactions"),
        F.count(F.when(~valid, F.lit(1))).alias("quarantine"),
    )
    parts = [
        txn_counts.select("batch_date", F.lit("transactions").alias("feed"), F.col("transactions").alias("n")),
        txn_counts.select("batch_date", F.lit("quarantine").alias("feed"), F.col("quarantine").alias("n")),
        terminal_feed.groupBy(tag_to_date("file_name").alias("batch_date")).count()
        .select("batch_date", F.lit("terminals").alias("feed"), F.col("count").alias("n")),
        blacklist_increment(blacklist_feed).groupBy("batch_date").count()
        .select("batch_date", F.lit("blacklist").alias("feed"), F.col("count").alias("n")),
    ]
    for feed, snap in (("accounts", account_snap), ("cards", card_snap), ("clients", client_snap)):
        parts.append(change_extract(snap, feed).groupBy("batch_date").count()
                     .select("batch_date", F.lit(feed).alias("feed"), F.col("count").alias("n")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    days = _run_days(
        txn_feed.select(tag_to_date("file_name").alias("batch_date")),
        terminal_feed.select(tag_to_date("file_name").alias("batch_date")),
        blacklist_feed.select(tag_to_date("file_name").alias("batch_date")),
        account_snap.select(F.col("snapshot_dt").alias("batch_date")),
        card_snap.select(F.col("snapshot_dt").alias("batch_date")),
        client_snap.select(F.col("snapshot_dt").alias("batch_date")),
    )
    feeds = ["transactions", "quarantine", "terminals", "blacklist", "accounts", "cards", "clients"]
    grid = days.select("batch_date", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))
    return (grid.join(counts, ["batch_date", "feed"], "left")
            .select("batch_date", "feed", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def feed_file_inventory(txn_feed: DataFrame, terminal_feed: DataFrame,
                        blacklist_feed: DataFrame) -> DataFrame:
    """Files of the three file feeds grouped by date tag, naming any feed missing that day."""
    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(tag_to_date("file_name").alias("batch_date")).agg(
            F.count(F.lit(1)).alias(name))

    days = (per_day(txn_feed, "n_transactions")
            .join(per_day(terminal_feed, "n_terminals"), "batch_date", "full")
            .join(per_day(blacklist_feed, "n_blacklist"), "batch_date", "full")
            .where(F.col("batch_date").isNotNull()))
    missing = F.concat_ws(",", *[
        F.when(F.col(c).isNull(), F.lit(name))
        for c, name in (("n_transactions", "transactions"), ("n_terminals", "terminals"),
                        ("n_blacklist", "blacklist"))
    ])
    return days.select(
        "batch_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_transactions", "n_terminals", "n_blacklist")],
        missing.alias("missing"),
    )
