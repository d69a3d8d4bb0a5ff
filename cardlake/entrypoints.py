"""Ready-to-run jobs: each takes a Spark session and a landing folder of feed tables.

Parameters that name a batch day default to the last day with a transaction
file in the landing folder. Report stamps default to the midnight that ends
the batch day, so repeated runs give identical output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.columns import batch_days
from cardlake.plans import activity as A
from cardlake.plans import estimates as S
from cardlake.plans import fraud as FR
from cardlake.plans import history as H
from cardlake.plans import ingest as I
from cardlake.plans import monitoring as M
from cardlake.plans import nightly as N
from cardlake.plans import rules as R
from cardlake.session import scratch_dir
from cardlake.sources.tables import Feeds, load_feeds


def last_batch_day(feeds: Feeds) -> dt.date:
    """The latest date tag of the transaction files (one scalar to the driver)."""
    return batch_days(feeds.txn_feed).agg(F.max("batch_date")).first()[0]


def _day(feeds: Feeds, day: dt.date | None) -> dt.date:
    return day if day is not None else last_batch_day(feeds)


def _stamp(day: dt.date, report_ts: dt.datetime | None) -> dt.datetime:
    return report_ts if report_ts is not None else dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


# ------------------------------------------------------------------ staging and facts

def transaction_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    return I.transaction_feed_ingest(load_feeds(spark, root).txn_feed)


def transaction_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return I.transaction_feed_quarantine(load_feeds(spark, root).txn_feed)


def transaction_fact(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return I.transaction_fact(load_feeds(spark, root).txn_feed, day)


def blacklist_increment(spark: SparkSession, root: str) -> DataFrame:
    return I.blacklist_increment(load_feeds(spark, root).blacklist_feed)


def blacklist_fact(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return I.blacklist_fact(load_feeds(spark, root).blacklist_feed, day)


def account_change_extract(spark: SparkSession, root: str) -> DataFrame:
    return I.change_extract(load_feeds(spark, root).account_snap, "accounts")


def card_change_extract(spark: SparkSession, root: str) -> DataFrame:
    return I.change_extract(load_feeds(spark, root).card_snap, "cards")


def client_change_extract(spark: SparkSession, root: str) -> DataFrame:
    return I.change_extract(load_feeds(spark, root).client_snap, "clients")


def watermark_advance(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return I.watermark_advance(f.txn_feed, f.blacklist_feed, f.account_snap, f.card_snap, f.client_snap)


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return I.batch_counts(f.txn_feed, f.terminal_feed, f.blacklist_feed, f.account_snap,
                          f.card_snap, f.client_snap)


def batch_clock(spark: SparkSession, root: str) -> DataFrame:
    return I.batch_clock(load_feeds(spark, root).txn_feed)


def feed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return I.feed_file_inventory(f.txn_feed, f.terminal_feed, f.blacklist_feed)


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    return I.late_transactions(load_feeds(spark, root).txn_feed)


def duplicate_trans_ids(spark: SparkSession, root: str) -> DataFrame:
    return I.duplicate_trans_ids(load_feeds(spark, root).txn_feed)


# ------------------------------------------------------------------ histories

def card_history(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return H.card_history(load_feeds(spark, root).card_snap, day)


def account_history(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return H.account_history(load_feeds(spark, root).account_snap, day)


def client_history(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return H.client_history(load_feeds(spark, root).client_snap, day)


def terminal_history(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return H.terminal_history(load_feeds(spark, root).terminal_feed, day)


def terminal_history_tracked(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return H.terminal_history_tracked(load_feeds(spark, root).terminal_feed, day)


def new_terminals(spark: SparkSession, root: str) -> DataFrame:
    return H.new_terminals(load_feeds(spark, root).terminal_feed)


def vanished_keys(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return H.vanished_keys(f.account_snap, f.card_snap, f.client_snap, f.terminal_feed)


def current_card_owner(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return H.current_card_owner(f.card_snap, f.account_snap, f.client_snap)


def card_owner_as_of(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """Owners at ``at``; by default noon of the last batch day."""
    f = load_feeds(spark, root)
    if at is None:
        at = dt.datetime.combine(last_batch_day(f), dt.time(12))
    return H.card_owner_as_of(f.card_snap, f.account_snap, f.client_snap, at)


def client_history_as_of(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """Client versions at ``at``; by default noon of the last batch day."""
    f = load_feeds(spark, root)
    if at is None:
        at = dt.datetime.combine(last_batch_day(f), dt.time(12))
    return H.client_as_of(f.client_snap, at)


def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return H.history_integrity_check(f.card_snap, f.account_snap, f.client_snap, f.terminal_feed)


def client_change_audit(spark: SparkSession, root: str) -> DataFrame:
    return H.client_change_audit(load_feeds(spark, root).client_snap)


def history_vs_dump_diff(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return H.history_vs_dump_diff(f.account_snap, f.card_snap, f.client_snap)


# ------------------------------------------------------------------ enrichment and fraud

def enrich_as_of(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return FR.enrich_as_of(f, _day(f, day))


def card_sequence(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return FR.card_sequence(f, _day(f, day))


def rule_city_hop(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return FR.rule_city_hop(f, _day(f, day))


def rule_invalid_passport(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return FR.rule_invalid_passport(f, _day(f, day))


def rule_invalid_account(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return FR.rule_invalid_account(f, _day(f, day))


def rule_amount_probing(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return FR.rule_amount_probing(f, _day(f, day))


def city_hop_pairs(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return FR.city_hop_pairs(f, _day(f, day))


def fraud_report(spark: SparkSession, root: str, day: dt.date | None = None,
                 report_ts: dt.datetime | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    d = _day(f, day)
    return FR.fraud_report(f, d, _stamp(d, report_ts))


def fraud_report_all_batches(spark: SparkSession, root: str,
                             report_ts: dt.datetime | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return FR.fraud_report_all_batches(f, _stamp(last_batch_day(f), report_ts))


def fraud_report_own_rules(spark: SparkSession, root: str, rules: Sequence[R.Rule] | None = None,
                           report_ts: dt.datetime | None = None) -> DataFrame:
    """The report of every batch day under the bank's own ordered rules.

    By default: use of deleted cards, the four standard rules, then a success after three rejects.
    """
    f = load_feeds(spark, root)
    rules = [R.deleted_card(), *R.standard_rules(), R.repeated_rejects(3)] if rules is None else rules
    return FR.fraud_report_all_batches(f, _stamp(last_batch_day(f), report_ts), rules)


def rule_threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    return FR.rule_threshold_backtest(load_feeds(spark, root))


def rule_overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    return FR.rule_overlap_counts(load_feeds(spark, root))


# ------------------------------------------------------------------ activity

def terminal_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.terminal_daily_activity(load_feeds(spark, root).txn_feed)


def card_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    return A.card_daily_spend(load_feeds(spark, root).txn_feed)


def terminal_reject_rate(spark: SparkSession, root: str) -> DataFrame:
    return A.terminal_reject_rate(load_feeds(spark, root).txn_feed)


def top_terminals_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return A.top_terminals_by_amount(load_feeds(spark, root).txn_feed)


def top_cards_by_amount(spark: SparkSession, root: str) -> DataFrame:
    return A.top_cards_by_amount(load_feeds(spark, root).txn_feed)


def unknown_terminal_transactions(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return A.unknown_terminal_transactions(f.txn_feed, f.terminal_feed)


def unknown_card_transactions(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return A.unknown_card_transactions(f.txn_feed, f.card_snap)


def dormant_card_reactivation(spark: SparkSession, root: str) -> DataFrame:
    return A.dormant_card_reactivation(load_feeds(spark, root).txn_feed)


def card_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return A.card_activity_sessions(load_feeds(spark, root).txn_feed)


def card_velocity_sliding(spark: SparkSession, root: str) -> DataFrame:
    return A.card_velocity_sliding(load_feeds(spark, root).txn_feed)


def deleted_card_activity(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return A.deleted_card_activity(f.txn_feed, f.card_snap)


def card_first_use(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return A.card_first_use(f.txn_feed, f.card_snap)


def client_exposure(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return A.client_exposure(f, _day(f, day))


def blacklisted_client_activity(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return A.blacklisted_client_activity(f, _day(f, day))


def daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_fraud_summary(load_feeds(spark, root))


def fraud_by_city(spark: SparkSession, root: str) -> DataFrame:
    return A.fraud_by_city(load_feeds(spark, root))


def repeat_flagged_clients(spark: SparkSession, root: str) -> DataFrame:
    return A.repeat_flagged_clients(load_feeds(spark, root))


def terminal_fraud_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return A.terminal_fraud_hotspots(load_feeds(spark, root))


# ------------------------------------------------------------------ monitoring

def terminal_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return M.terminal_snapshot_diff(load_feeds(spark, root).terminal_feed)


def terminal_moves(spark: SparkSession, root: str) -> DataFrame:
    return M.terminal_moves(load_feeds(spark, root).terminal_feed)


def reactivated_keys(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return M.reactivated_keys(f.card_snap, f.account_snap, f.client_snap)


def card_reassignments(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return M.card_reassignments(f.card_snap, f.account_snap)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return M.orphan_references(f.account_snap, f.card_snap, f.client_snap)


def passports_expiring_soon(spark: SparkSession, root: str) -> DataFrame:
    return M.passports_expiring_soon(load_feeds(spark, root).client_snap)


def shared_phone_clients(spark: SparkSession, root: str) -> DataFrame:
    return M.shared_phone_clients(load_feeds(spark, root).client_snap)


def account_expiry_calendar(spark: SparkSession, root: str) -> DataFrame:
    return M.account_expiry_calendar(load_feeds(spark, root).account_snap)


def lost_backdated_changes(spark: SparkSession, root: str) -> DataFrame:
    f = load_feeds(spark, root)
    return M.lost_backdated_changes(f.account_snap, f.card_snap, f.client_snap)


def blacklist_late_entries(spark: SparkSession, root: str) -> DataFrame:
    return M.blacklist_late_entries(load_feeds(spark, root).blacklist_feed)


# ------------------------------------------------------------------ nightly load

def _warehouse(spark: SparkSession, label: str) -> N.Warehouse:
    return N.Warehouse(spark, scratch_dir(spark, label))


def daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Every batch day loaded in order from an empty warehouse; the stored report."""
    f = load_feeds(spark, root)
    wh = _warehouse(spark, "warehouse")
    days = N.run_days(f)
    for day in days:
        wh.run(f, day, _stamp(day, None))
    return _report_out(wh.fraud_report())


def batch_load_one_day(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Load the days before ``day`` (the stored state), then run ``day`` alone."""
    f = load_feeds(spark, root)
    day = _day(f, day)
    wh = _warehouse(spark, "warehouse")
    for d in [d for d in N.run_days(f) if d < day]:
        wh.run(f, d, _stamp(d, None))
    return _report_out(wh.run(f, day, _stamp(day, None)))


def batch_replay_idempotent(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Load through ``day``, run ``day`` again; the stored report of all days."""
    f = load_feeds(spark, root)
    day = _day(f, day)
    wh = _warehouse(spark, "warehouse")
    for d in [d for d in N.run_days(f) if d <= day]:
        wh.run(f, d, _stamp(d, None))
    wh.run(f, day, _stamp(day, None))
    return _report_out(wh.fraud_report())


def load_restart_after_stop(spark: SparkSession, root: str, day: dt.date | None = None,
                            stop_after: str = "client_history") -> DataFrame:
    """Load through ``day`` with the run of ``day`` stopped after one write and restarted."""
    f = load_feeds(spark, root)
    day = _day(f, day)
    wh = _warehouse(spark, "warehouse")
    for d in [d for d in N.run_days(f) if d <= day]:
        if d == day:
            try:
                wh.run(f, d, _stamp(d, None), stop_after=stop_after)
            except N.StopRequested:
                pass
        wh.run(f, d, _stamp(d, None))
    return _report_out(wh.fraud_report())


def _report_out(df: DataFrame) -> DataFrame:
    return df.select("batch_date", "event_dt", "passport", "fio", "phone", "event_type", "report_dt")


# ------------------------------------------------------------------ estimates and profiles

def approx_distinct_cards_per_terminal(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_cards_per_terminal(load_feeds(spark, root).txn_feed)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_amount_quantiles(load_feeds(spark, root).txn_feed)


def approx_heavy_terminals(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_heavy_terminals(load_feeds(spark, root).txn_feed)


def audit_sample(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    return S.audit_sample(load_feeds(spark, root).txn_feed, seed)


def identity_link_components(spark: SparkSession, root: str) -> DataFrame:
    return S.identity_link_components(load_feeds(spark, root).client_snap)


def card_spend_clusters(spark: SparkSession, root: str) -> DataFrame:
    return S.card_spend_clusters(load_feeds(spark, root))


def transaction_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return S.transaction_anomaly_scores(load_feeds(spark, root))


def enrich_all_versions(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    return FR.enrich_all_versions(f, _day(f, day))


def fraud_report_all_versions(spark: SparkSession, root: str, day: dt.date | None = None,
                              report_ts: dt.datetime | None = None) -> DataFrame:
    f = load_feeds(spark, root)
    d = _day(f, day)
    return FR.fraud_report_all_versions(f, d, _stamp(d, report_ts))
