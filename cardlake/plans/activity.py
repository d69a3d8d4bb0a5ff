"""Activity reports over the transaction fact and the enriched transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.columns import wall_seconds, week
from cardlake.operators import asof
from cardlake.operators.sequence import with_neighbours
from cardlake.operators.sessions import max_in_window, sessionize
from cardlake.plans import fraud as FR
from cardlake.plans import history as H
from cardlake.plans.ingest import transaction_fact
from cardlake.sources.tables import Feeds

SUCCESS, REJECT = "SUCCESS", "REJECT"


def _sum_amt(cond=None):
    value = F.col("amt") if cond is None else F.when(cond, F.col("amt"))
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")


def terminal_daily_activity(txn_feed: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Per terminal and calendar day: transactions, successes, rejects, amount, cards."""
    fact = transaction_fact(txn_feed, through).where(F.col("terminal").isNotNull())
    return fact.groupBy("terminal", F.to_date("trans_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count(F.when(F.col("oper_result") == SUCCESS, 1)).alias("n_success"),
        F.count(F.when(F.col("oper_result") == REJECT, 1)).alias("n_reject"),
        _sum_amt().alias("total_amt"),
        F.count_distinct("card_num").alias("n_cards"),
    )


def card_daily_spend(txn_feed: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Per card and calendar day: transactions, successful amount, largest amount, terminals."""
    fact = transaction_fact(txn_feed, through).where(F.col("card_num").isNotNull())
    return fact.groupBy("card_num", F.to_date("trans_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_tx"),
        _sum_amt(F.col("oper_result") == SUCCESS).alias("success_amt"),
        F.max("amt").alias("max_amt"),
        F.count_distinct("terminal").alias("n_terminals"),
    )


def terminal_reject_rate(txn_feed: DataFrame, min_rows: int = 50,
                         through: dt.date | None = None) -> DataFrame:
    """Terminals with at least ``min_rows`` operations and their share of rejects."""
    fact = transaction_fact(txn_feed, through).where(F.col("terminal").isNotNull())
    agg = fact.groupBy("terminal").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count(F.when(F.col("oper_result") == REJECT, 1)).alias("n_reject"))
    return agg.where(F.col("n_tx") >= min_rows).withColumn(
        "reject_rate", (F.col("n_reject") / F.col("n_tx")).cast("double"))


def top_terminals_by_amount(txn_feed: DataFrame, k: int = 10,
                            through: dt.date | None = None) -> DataFrame:
    """The ``k`` terminals with the largest successful amount on each day."""
    fact = transaction_fact(txn_feed, through).where(
        (F.col("oper_result") == SUCCESS) & F.col("terminal").isNotNull())
    per = fact.groupBy(F.to_date("trans_date").alias("day"), "terminal").agg(
        _sum_amt().alias("total_amt"))
    w = Window.partitionBy("day").orderBy(F.desc("total_amt"), F.asc("terminal"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "terminal", "total_amt"))


def top_cards_by_amount(txn_feed: DataFrame, k: int = 100,
                        through: dt.date | None = None) -> DataFrame:
    """The ``k`` cards with the largest successful amount over the period."""
    fact = transaction_fact(txn_feed, through).where(
        (F.col("oper_result") == SUCCESS) & F.col("card_num").isNotNull())
    per = fact.groupBy("card_num").agg(_sum_amt().alias("total_amt"),
                                       F.count(F.lit(1)).alias("n_tx"))
    # a global top-k: each task keeps its own k best, then one merge of k rows per task
    top = per.orderBy(F.desc("total_amt"), F.asc("card_num")).limit(k)
    w = Window.orderBy(F.desc("total_amt"), F.asc("card_num"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "card_num",
                      "total_amt", "n_tx")


def unknown_terminal_transactions(txn_feed: DataFrame, terminal_feed: DataFrame,
                                  through: dt.date | None = None) -> DataFrame:
    """Terminal ids used in transactions but never listed in any terminal snapshot."""
    fact = transaction_fact(txn_feed, through).where(F.col("terminal").isNotNull())
    known = terminal_feed.select(F.col("terminal_id").alias("terminal")).distinct()
    return fact.join(known, "terminal", "left_anti").groupBy("terminal").agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_distinct("card_num").alias("n_cards"),
        F.min("trans_date").alias("first_trans_date"), F.max("trans_date").alias("last_trans_date"))


def unknown_card_transactions(txn_feed: DataFrame, card_snap: DataFrame,
                              through: dt.date | None = None) -> DataFrame:
    """Card numbers used in transactions that the card source never lists."""
    fact = transaction_fact(txn_feed, through).where(F.col("card_num").isNotNull())
    known = card_snap.select(F.rtrim("card_num").alias("card_num")).distinct()
    return fact.join(known, "card_num", "left_anti").groupBy("card_num").agg(
        F.count(F.lit(1)).alias("n_tx"), _sum_amt().alias("total_amt"),
        F.count_distinct("terminal").alias("n_terminals"),
        F.min("trans_date").alias("first_trans_date"), F.max("trans_date").alias("last_trans_date"))


def dormant_card_reactivation(txn_feed: DataFrame, days: int = 14,
                              through: dt.date | None = None) -> DataFrame:
    """Card uses that come at least ``days`` days after the card's previous transaction.

    The card's distinct times are compared, so every repeat of a use counts.
    """
    fact = transaction_fact(txn_feed, through).where(F.col("card_num").isNotNull())
    times = fact.select("card_num", "trans_date").distinct()
    seq = with_neighbours(times, by=["card_num"], order=[F.asc("trans_date")],
                          bucket=week("trans_date"), back={1: ["trans_date"]})
    gap_secs = wall_seconds(F.col("trans_date")) - wall_seconds(F.col("prev_trans_date"))
    back = seq.where(F.col("trans_date") >= F.col("prev_trans_date") + F.expr(f"INTERVAL {days} DAYS"))
    return (fact.select("card_num", "trans_id", "trans_date").join(back, ["card_num", "trans_date"])
            .select("card_num", "trans_id", "trans_date", "prev_trans_date",
                    F.floor(gap_secs / 86400).cast("int").alias("gap_days")))


def card_activity_sessions(txn_feed: DataFrame, gap_minutes: int = 30,
                           through: dt.date | None = None) -> DataFrame:
    """Each card's activity split into sessions at silences longer than ``gap_minutes``."""
    fact = transaction_fact(txn_feed, through).where(F.col("card_num").isNotNull())
    rows = sessionize(fact, "card_num", "trans_date", f"INTERVAL {gap_minutes} MINUTES")
    return rows.groupBy("card_num", "session_start").agg(
        F.max("trans_date").alias("session_end"), F.count(F.lit(1)).alias("n_tx"),
        _sum_amt().alias("total_amt"), F.count_distinct("terminal").alias("n_terminals"))


def card_velocity_sliding(txn_feed: DataFrame, minutes: int = 10,
                          through: dt.date | None = None) -> DataFrame:
    """Per card and day: the most transactions within any ``minutes``-long span."""
    fact = transaction_fact(txn_feed, through).where(F.col("card_num").isNotNull())
    out = max_in_window(fact, "card_num", "trans_date", minutes * 60)
    return out.select("card_num", "day", F.col("max_in_window").cast("bigint").alias("max_in_10min"),
                      F.col("n_tx").cast("bigint"))


def deleted_card_activity(txn_feed: DataFrame, card_snap: DataFrame,
                          through: dt.date | None = None) -> DataFrame:
    """Transactions made with a card whose version in effect at that time is a tombstone."""
    fact = transaction_fact(txn_feed, through).where(F.col("card_num").isNotNull()) \
        .withColumn("run", F.lit(None).cast("date"))
    iv = H.intervals(card_snap, H.CARD, through).select(
        F.rtrim("card_num").alias("card_key"), "deleted_flg", "effective_from", "iv_from", "iv_to",
        F.lit(None).cast("date").alias("d_lo"), F.lit(None).cast("date").alias("d_hi"))
    joined = asof.asof_join(fact, iv, F.col("card_num"), "card_key")
    return joined.where(F.col("deleted_flg") == 1).select(
        "trans_id", "trans_date", "card_num", "amt", "oper_result",
        F.col("effective_from").alias("deleted_since"))


def card_first_use(txn_feed: DataFrame, card_snap: DataFrame,
                   through: dt.date | None = None) -> DataFrame:
    """Hours from a card's creation in the source to its first transaction."""
    cards = card_snap.groupBy(F.rtrim("card_num").alias("card_num")).agg(
        F.min("snapshot_dt").alias("first_seen"),
        F.min_by("create_dt", "snapshot_dt").alias("create_dt"))
    first = transaction_fact(txn_feed, through).where(F.col("card_num").isNotNull()) \
        .groupBy("card_num").agg(F.min("trans_date").alias("first_trans_date"))
    hours = (wall_seconds(F.col("first_trans_date")) - wall_seconds(F.col("create_dt"))) / 3600.0
    return cards.join(first, "card_num", "left").select(
        "card_num", "first_seen", "create_dt", "first_trans_date",
        hours.cast("double").alias("hours_to_first_use"))


def client_exposure(feeds: Feeds, day: dt.date) -> DataFrame:
    """Per client: activity volume over the period, cards, cities, and any blacklist hit."""
    rows = FR.enrich_as_of(feeds, day).where(F.col("client_id").isNotNull())
    return rows.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_tx"),
        _sum_amt(F.col("oper_result") == SUCCESS).alias("success_amt"),
        F.count_distinct("card_num").alias("n_cards"),
        F.count_distinct("terminal_city").alias("n_cities"),
        F.bool_or("blacklisted").alias("blacklisted"))


def blacklisted_client_activity(feeds: Feeds, day: dt.date) -> DataFrame:
    """All card transactions of clients whose passport is on the blacklist."""
    return FR.enrich_as_of(feeds, day).where(F.col("blacklisted")).select(
        "trans_id", "trans_date", "card_num", "client_id", "passport_num", "amt", "oper_result",
        "terminal_city")


def daily_fraud_summary(feeds: Feeds) -> DataFrame:
    """Report volume per batch day and event type."""
    rows = FR.fraud_report_all_batches(feeds, dt.datetime(2000, 1, 1))
    return rows.groupBy("batch_date", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("passport").alias("n_passports"),
        F.count(F.when(F.col("passport").isNull(), 1)).alias("n_no_client"))


def _reported(feeds: Feeds) -> DataFrame:
    return FR.labelled_in_scope(feeds, None).where(F.col("event_type").isNotNull())


def fraud_by_city(feeds: Feeds) -> DataFrame:
    """Reported transactions per terminal city and event type over every batch day."""
    return _reported(feeds).groupBy("terminal_city", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("card_num").alias("n_cards"))


def repeat_flagged_clients(feeds: Feeds, min_days: int = 2) -> DataFrame:
    """Clients reported on at least ``min_days`` batch days."""
    agg = _reported(feeds).where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count_distinct("run").alias("n_days"), F.count(F.lit(1)).alias("n_events"),
        F.min("run").alias("first_batch"), F.max("run").alias("last_batch"),
        F.count_distinct("event_type").alias("n_types"))
    return agg.where(F.col("n_days") >= min_days)


def terminal_hotspots(traffic: DataFrame, reported: DataFrame, min_lift: float = 3.0,
                      min_reported: int = 2) -> DataFrame:
    """Terminal-weeks whose share of reported transactions far exceeds their share of traffic.

    ``traffic`` holds every loaded transaction and ``reported`` the reported
    ones, both with ``terminal`` and ``trans_date``. Per Monday-based week,
    ``lift`` is the terminal's share of the week's reported transactions over
    its share of the week's traffic; rows with ``lift >= min_lift`` and at
    least ``min_reported`` reported transactions are kept. Both counts are
    partial aggregates shuffled on (week, terminal), so a busy terminal costs
    one row per task; the week totals are one row per calendar week and are
    broadcast.
    """
    week = F.to_date(F.date_trunc("week", F.col("trans_date"))).alias("week")

    def per_terminal(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("terminal").isNotNull()).groupBy(week, "terminal") \
            .agg(F.count(F.lit(1)).alias(name))

    tx = per_terminal(traffic, "n_tx")
    rep = per_terminal(reported, "n_reported")
    totals = tx.groupBy("week").agg(F.sum("n_tx").alias("week_tx")).join(
        rep.groupBy("week").agg(F.sum("n_reported").alias("week_reported")), "week")
    j = rep.join(tx, ["week", "terminal"]).join(F.broadcast(totals), "week")
    traffic_share = F.col("n_tx") / F.col("week_tx")
    reported_share = F.col("n_reported") / F.col("week_reported")
    out = j.select("week", "terminal", "n_tx", "n_reported",
                   traffic_share.alias("traffic_share"), reported_share.alias("reported_share"),
                   (reported_share / traffic_share).alias("lift"))
    return out.where((F.col("lift") >= min_lift) & (F.col("n_reported") >= min_reported))


def terminal_fraud_hotspots(feeds: Feeds, min_lift: float = 3.0, min_reported: int = 2) -> DataFrame:
    """Weekly hotspot terminals over every batch day.

    A transaction counts as reported when the run that loaded it labels it,
    so each loaded row is counted once even where later runs also see it.
    """
    labelled = FR.labelled_in_scope(feeds, None)
    reported = labelled.where(F.col("event_type").isNotNull() & (F.col("run") == F.col("batch_date")))
    return terminal_hotspots(transaction_fact(feeds.txn_feed), reported, min_lift, min_reported)
