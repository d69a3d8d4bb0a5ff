"""Type-2 histories of terminals, accounts, cards and clients, and the jobs that read them.

All histories are replayed over every run day in one job (see
``cardlake.operators.scd2``): the result equals what the nightly runs store,
run after run, without looping over days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.columns import change_ts, open_ts, same_value, tag_to_date
from cardlake.operators import scd2
from cardlake.plans.ingest import conform_snapshot


@dataclass(frozen=True)
class Dimension:
    name: str          # dimension label used in reports
    source: str        # feed the dimension is built from
    key: str           # key column of the history
    attrs: tuple       # attribute columns carried by each version
    mode: str          # replay rules, see cardlake.operators.scd2


CARD = Dimension("card", "cards", "card_num", ("account_num",), "source")
ACCOUNT = Dimension("account", "accounts", "account_num", ("valid_to", "client"), "source")
CLIENT = Dimension("client", "clients", "client_id",
                   ("last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                    "passport_valid_to", "phone"), "source")
TERMINAL = Dimension("terminal", "terminals", "terminal_id",
                     ("terminal_type", "terminal_city", "terminal_address"), "snapshot")
TERMINAL_TRACKED = Dimension("terminal", "terminals", "terminal_id", TERMINAL.attrs, "tracked")

SOURCE_DIMENSIONS = {"card": CARD, "account": ACCOUNT, "client": CLIENT}


def source_records(snap: DataFrame, dim: Dimension) -> DataFrame:
    """Per key and dump day: taken by the extract, change stamp, attributes, next run day.

    One aggregation gives the per-day table (watermark before the day, next
    run day); it is broadcast back to the rows, bounded by the calendar.
    """
    rows = conform_snapshot(snap, dim.source).withColumn("change_ts", change_ts())
    per_day = rows.groupBy(F.col("snapshot_dt").alias("d")).agg(F.max("change_ts").alias("_m"))
    before = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    days = scd2.day_table(per_day.select("d", F.max("_m").over(before).alias("_wm")))
    recs = rows.withColumnRenamed("snapshot_dt", "d").join(F.broadcast(days), "d")
    taken = F.col("change_ts").isNotNull() & (F.col("_wm").isNull() | (F.col("change_ts") > F.col("_wm")))
    return recs.select(dim.key, "d", F.coalesce(taken, F.lit(False)).alias("taken"),
                       F.col("change_ts").alias("c"), *dim.attrs, "next_run")


def terminal_day_rows(terminal_feed: DataFrame) -> DataFrame:
    """One row per terminal and workbook day; a terminal listed twice keeps its smallest row."""
    smallest = F.min(F.struct("terminal_type", "terminal_city", "terminal_address"))
    return (terminal_feed.groupBy("terminal_id", tag_to_date("file_name").alias("d"))
            .agg(smallest.alias("r"), F.count(F.lit(1)).alias("n_rows"))
            .select("terminal_id", "d", "r.*", "n_rows"))


def terminal_records(terminal_feed: DataFrame) -> DataFrame:
    rows = terminal_day_rows(terminal_feed)
    days = scd2.day_table(rows.select("d").distinct())
    return rows.join(F.broadcast(days), "d").select(
        "terminal_id", "d", F.lit(True).alias("taken"), F.lit(None).cast("timestamp_ntz").alias("c"),
        *TERMINAL.attrs, "next_run")


def fold(df: DataFrame, dim: Dimension) -> DataFrame:
    """Every key of the dimension with the ordered list of versions it gained."""
    records = terminal_records(df) if dim.source == "terminals" else source_records(df, dim)
    records = scd2.with_gaps(records, dim.key)
    return scd2.fold_versions(records, dim.key, list(dim.attrs), dim.mode)


def history(df: DataFrame, dim: Dimension, through: dt.date | None = None,
            keep_opened: bool = False) -> DataFrame:
    """The history as stored after run ``through`` (after all runs when None)."""
    return scd2.history_rows(fold(df, dim), dim.key, list(dim.attrs), through, keep_opened)


def card_history(card_snap: DataFrame, through: dt.date | None = None) -> DataFrame:
    return history(card_snap, CARD, through)


def account_history(account_snap: DataFrame, through: dt.date | None = None) -> DataFrame:
    return history(account_snap, ACCOUNT, through)


def client_history(client_snap: DataFrame, through: dt.date | None = None) -> DataFrame:
    return history(client_snap, CLIENT, through)


def terminal_history(terminal_feed: DataFrame, through: dt.date | None = None) -> DataFrame:
    return history(terminal_feed, TERMINAL, through)


def terminal_history_tracked(terminal_feed: DataFrame, through: dt.date | None = None) -> DataFrame:
    return history(terminal_feed, TERMINAL_TRACKED, through)


def intervals(df: DataFrame, dim: Dimension, through: dt.date | None = None,
              per_run: bool = False) -> DataFrame:
    """As-of lookup intervals of a dimension (see ``scd2.asof_intervals``)."""
    return scd2.asof_intervals(fold(df, dim), dim.key, list(dim.attrs), through, per_run)


def new_terminals(terminal_feed: DataFrame) -> DataFrame:
    """Terminals listed for the first time in a snapshot; their history starts a day later."""
    first = terminal_feed.groupBy("terminal_id").agg(F.min(tag_to_date("file_name")).alias("batch_date"))
    return first.select("batch_date", "terminal_id",
                        (F.col("batch_date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
                        .alias("effective_from"))


def vanished_keys(account_snap: DataFrame, card_snap: DataFrame, client_snap: DataFrame,
                  terminal_feed: DataFrame) -> DataFrame:
    """Per run and dimension, live keys the day's source no longer lists.

    These are exactly the keys that gain a tombstone in that run.
    """
    parts = []
    for dim, df in ((ACCOUNT, account_snap), (CARD, card_snap), (CLIENT, client_snap),
                    (TERMINAL, terminal_feed)):
        rows = history(df, dim, keep_opened=True)
        parts.append(rows.where(F.col("deleted_flg") == 1).select(
            F.col("opened_on").alias("batch_date"), F.lit(dim.name).alias("dimension"),
            F.col(dim.key).alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _live_open(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("effective_to") == open_ts()) & (F.col("deleted_flg") == 0))


def current_card_owner(card_snap: DataFrame, account_snap: DataFrame,
                       client_snap: DataFrame) -> DataFrame:
    """Card to account to client chain from the live open versions after the last run."""
    cards = _live_open(card_history(card_snap)).select(
        F.rtrim("card_num").alias("card_num"), "account_num")
    accounts = _live_open(account_history(account_snap)).select("account_num", "valid_to", "client")
    clients = _live_open(client_history(client_snap)).select(
        F.col("client_id"), "last_name", "first_name", "patronymic", "passport_num", "phone")
    return (cards.join(accounts, "account_num", "left")
            .join(clients, F.col("client") == F.col("client_id"), "left")
            .select("card_num", "account_num", "valid_to", "client_id", "last_name",
                    "first_name", "patronymic", "passport_num", "phone"))


def _at(df: DataFrame, dim: Dimension, at: dt.datetime) -> DataFrame:
    """Lookup intervals of a dimension that contain the time ``at``."""
    t = F.lit(at).cast("timestamp_ntz")
    return intervals(df, dim).where(scd2.in_effect(t, F.col("iv_from"), F.col("iv_to")))


def client_as_of(client_snap: DataFrame, at: dt.datetime) -> DataFrame:
    """Every client's version in effect at ``at``, one row per client.

    The same lookup the owner chain and the fraud rules use; ``deleted_flg`` is
    1 where the client had been removed from the source by then.
    """
    return _at(client_snap, CLIENT, at).select("client_id", *CLIENT.attrs, "deleted_flg")


def card_owner_as_of(card_snap: DataFrame, account_snap: DataFrame, client_snap: DataFrame,
                     at: dt.datetime) -> DataFrame:
    """Card, account and client versions in effect at ``at`` for every card ever stored."""
    cards = _at(card_snap, CARD, at).select(F.rtrim("card_num").alias("card_num"), "account_num",
                                            F.col("deleted_flg").alias("card_deleted"))
    accounts = _at(account_snap, ACCOUNT, at).select("account_num", "valid_to", "client")
    clients = client_as_of(client_snap, at).select("client_id", "passport_num")
    return (cards.join(accounts, "account_num", "left")
            .join(clients, F.col("client") == F.col("client_id"), "left")
            .select("card_num", "account_num", "card_deleted", "valid_to", "client_id",
                    "passport_num"))


def history_integrity_check(card_snap: DataFrame, account_snap: DataFrame,
                            client_snap: DataFrame, terminal_feed: DataFrame) -> DataFrame:
    """Keys of the stored histories that break the type-2 invariants."""
    parts = []
    for dim, df in ((CARD, card_snap), (ACCOUNT, account_snap), (CLIENT, client_snap),
                    (TERMINAL, terminal_feed)):
        parts.append(check_history(history(df, dim), dim.key, dim.name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_history(rows: DataFrame, key: str, dimension: str) -> DataFrame:
    """Invariant violations of one stored history: one row per key and problem."""
    is_open = F.col("effective_to") == open_ts()
    per_key = rows.groupBy(key).agg(
        F.count(F.when(is_open, F.lit(1))).alias("n_open"),
        F.max("effective_from").alias("last_from"),
        F.max(F.when(is_open, F.col("effective_from"))).alias("open_from"),
        F.count(F.when(~F.col("deleted_flg").isin(0, 1) | F.col("deleted_flg").isNull(),
                       F.lit(1))).alias("n_bad_flag"),
    )
    problems = F.array_compact(F.array(
        F.when(F.col("n_open") > 1, F.lit("many_open")),
        F.when(F.col("n_open") == 0, F.lit("no_open")),
        F.when((F.col("n_open") == 1) & (F.col("open_from") < F.col("last_from")),
               F.lit("open_not_last")),
        F.when(F.col("n_bad_flag") > 0, F.lit("flag")),
    ))
    return per_key.select(F.lit(dimension).alias("dimension"), F.col(key).alias("key_value"),
                          F.explode(problems).alias("problem"))


def client_change_audit(client_snap: DataFrame) -> DataFrame:
    """Per client: live versions, and how often phone, passport and last name changed."""
    folded = fold(client_snap, CLIENT)
    live = F.filter("versions", lambda v: v["flag"] == 0)

    def changes(field: str):
        idx = F.sequence(F.lit(1), F.greatest(F.size(live) - 1, F.lit(1)))
        differs = F.filter(idx, lambda i: (i < F.size(live)) & ~same_value(
            F.element_at(live, i)["attrs"][field], F.element_at(live, i + 1)["attrs"][field]))
        return F.size(differs).cast("bigint")

    return folded.select(
        "client_id",
        F.size(live).cast("bigint").alias("n_versions"),
        changes("phone").alias("n_phone"),
        changes("passport_num").alias("n_passport"),
        changes("last_name").alias("n_last_name"),
        F.size(F.filter("versions", lambda v: v["flag"] == 1)).cast("bigint").alias("n_deletes"),
    )


def _dump_rows(snap: DataFrame, dim: Dimension) -> DataFrame:
    df = snap.withColumnRenamed("account", "account_num") if dim.source in ("accounts", "cards") \
        else snap
    return df.select(F.col(dim.key), F.col("snapshot_dt").alias("d"), *dim.attrs)


def history_vs_dump_diff(account_snap: DataFrame, card_snap: DataFrame,
                         client_snap: DataFrame) -> DataFrame:
    """Per run day, keys whose live history disagrees with that day's source dump.

    A version is the key's open version for the runs from the day it was
    opened up to the day the next version was opened.
    """
    parts = []
    for dim, snap in ((ACCOUNT, account_snap), (CARD, card_snap), (CLIENT, client_snap)):
        run_days = snap.select(F.col("snapshot_dt").alias("d")).distinct()
        last_day = run_days.agg(F.max("d")).first()[0]
        rows = history(snap, dim, keep_opened=True).where(F.col("deleted_flg") == 0)
        until = F.coalesce(F.date_sub("next_opened", 1), F.lit(last_day))
        live = (rows.select(dim.key, *[F.col(a).alias("h_" + a) for a in dim.attrs],
                            F.explode(F.sequence("opened_on", until)).alias("d"))
                .join(F.broadcast(run_days), "d")
                .withColumn("_in_hist", F.lit(True)))
        dump = _dump_rows(snap, dim).withColumn("_in_dump", F.lit(True))
        both = dump.join(live, [dim.key, "d"], "full")
        differs = F.lit(False)
        for a in dim.attrs:
            differs = differs | ~same_value(F.col(a), F.col("h_" + a))
        kind = (F.when(F.col("_in_hist").isNull(), F.lit("missing"))
                .when(F.col("_in_dump").isNull(), F.lit("extra"))
                .when(differs, F.lit("stale")))
        parts.append(both.select(F.col("d").alias("batch_date"), F.lit(dim.name).alias("dimension"),
                                 F.col(dim.key).alias("key_value"), kind.alias("kind"))
                     .where(F.col("kind").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
