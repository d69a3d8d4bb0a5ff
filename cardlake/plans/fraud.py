"""Point-in-time enrichment, the four fraud rules and the fraud report.

Plan shape (per batch day ``run``):

1. fact rows of the runs that loaded them (for a single report only rows from
   the look-back before the batch clock on; for all batches each row is copied
   into the few runs whose report can see it),
2. as-of lookup of the terminal's city (terminal history is small; AQE turns
   the join into a broadcast when it is),
3. card sequence neighbours in a skew-safe two-level window,
4. as-of lookup of the card -> account -> client chain, resolved beforehand
   on the dimension side into one timeline keyed by card,
5. rules, first match wins, then the report scope ``trans_date >= batch_ts``.

Rules are a parameter (see ``rules``). Of the standard ones only amount probing looks
back, less than twenty minutes, so a report for day ``D`` needs no fact row older than
``D`` minus twenty minutes. For rules that look back any time, the last rows of each card are
carried along instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.columns import batch_days, full_name, wall_seconds, week
from cardlake.operators import asof, scd2
from cardlake.operators.sequence import neighbour_name, with_neighbours
from cardlake.plans import history as H
from cardlake.plans import rules as R
from cardlake.plans.ingest import blacklist_fact, transaction_fact
from cardlake.plans.rules import AMOUNT_PROBING, CITY_HOP, INVALID_ACCOUNT, INVALID_PASSPORT, Rule, batch_ts
from cardlake.sources.tables import Feeds

REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt"]
ENRICH_COLUMNS = ["trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal",
                  "terminal_city", "account_valid_to", "client_id", "last_name", "first_name",
                  "patronymic", "passport_num", "passport_valid_to", "phone", "blacklisted"]


def sequence_order() -> list[Column]:
    return [F.asc_nulls_first(c) for c in ("trans_date", "trans_id", "amt", "terminal", "oper_result")]


#: Neighbours that the sequence and pair reports show.
AHEAD = {1: ["trans_date", "terminal_city", "trans_id", "terminal"]}
BACK = {n: ["trans_date", "amt", "oper_result"] for n in (1, 2)}


# ---------------------------------------------------------------- inputs per run

def fact_rows_for_day(fact: DataFrame, day: dt.date, look_back: dt.timedelta | None = None) -> DataFrame:
    """Fact rows loaded by run ``day``; with ``look_back`` only those up to so much older than the batch clock."""
    rows = fact.where(F.col("batch_date") <= F.lit(day))
    if look_back is not None:
        rows = rows.where(F.col("trans_date") >= F.lit(dt.datetime.combine(day, dt.time()) - look_back))
    return rows.withColumn("run", F.lit(day))


def fact_rows_for_all_runs(fact: DataFrame, run_days: DataFrame, look_back: dt.timedelta | None = dt.timedelta(),
                           rows_back: int = 0) -> DataFrame:
    """Each fact row once per run whose report can see it.

    A row loaded on ``batch_date`` matters to the reports of the runs from its
    load day to the day its time plus the look-back falls on; usually one run.
    A row dated after the last run is copied up to that run only.

    Without a limit in time (``look_back`` None) a row also matters while it may be among the last
    ``rows_back`` of its card before a run: until so many later rows have happened and been
    loaded. Such copies are kept only for runs in which the card is reported on.
    """
    last = F.lit(run_days.agg(F.max("batch_date")).first()[0]).cast("date")
    own = F.least(F.to_date(F.col("trans_date") + F.lit(look_back or dt.timedelta())), last)

    def copied(rows: DataFrame, reach: Column) -> DataFrame:
        runs = F.when(F.col("batch_date") <= reach, F.sequence("batch_date", reach)).otherwise(F.array().cast("array<date>"))
        return rows.withColumn("run", F.explode(runs))

    if look_back is None and rows_back:
        seen = fact.withColumn("_seen", F.greatest("batch_date", F.to_date("trans_date")))
        seen = with_neighbours(seen, by=["card_num"], order=sequence_order(), bucket=week("trans_date"),
                               ahead={n: ["_seen"] for n in range(1, rows_back + 1)})
        later = [F.col(neighbour_name("next", n, "_seen")) for n in range(1, rows_back + 1)]
        # a row without a card is nobody's neighbour
        until = F.when(F.col("card_num").isNull(), own).when(later[-1].isNull(), last).otherwise(F.least(F.greatest(own, *later), last))
        rows = copied(seen, until).select(*fact.columns, "run", (F.col("run") <= F.to_date("trans_date")).alias("_own"))
        of_card = Window.partitionBy("run", "card_num", F.when(F.col("card_num").isNull(), F.col("trans_id")))
        rows = rows.withColumn("_reported", F.max("_own").over(of_card)).where("_reported").select(*fact.columns, "run")
    else:
        rows = copied(fact, own)
    return rows.join(F.broadcast(run_days.select(F.col("batch_date").alias("run")).distinct()), "run")


# ---------------------------------------------------------------- timelines

def terminal_timeline(terminal_feed: DataFrame, through: dt.date | None = None) -> DataFrame:
    iv = H.intervals(terminal_feed, H.TERMINAL, through, per_run=True)
    return iv.select("terminal_id", "terminal_city", F.col("effective_from").alias("terminal_from"),
                     "iv_from", "iv_to", "d_lo", "d_hi")


def terminal_timeline_final(terminal_feed: DataFrame) -> DataFrame:
    """Terminal lookup intervals of the history after the last run, valid for any run."""
    iv = H.intervals(terminal_feed, H.TERMINAL)
    return iv.select("terminal_id", "terminal_city", F.col("effective_from").alias("terminal_from"),
                     "iv_from", "iv_to", F.lit(None).cast("date").alias("d_lo"),
                     F.lit(None).cast("date").alias("d_hi"))


def owner_timeline(feeds: Feeds, through: dt.date | None = None) -> DataFrame:
    """Card -> account -> client -> blacklist, per card, for every time and run."""
    def iv(df, dim):
        return H.intervals(df, dim, through, per_run=True)

    cards = iv(feeds.card_snap, H.CARD).select(
        F.rtrim("card_num").alias("card_key"), "account_num",
        F.col("effective_from").alias("card_from"), F.col("deleted_flg").alias("card_deleted"),
        "iv_from", "iv_to", "d_lo", "d_hi")
    return _chain(cards, iv(feeds.account_snap, H.ACCOUNT), iv(feeds.client_snap, H.CLIENT),
                  blacklist_fact(feeds.blacklist_feed, through))


# ---------------------------------------------------------------- enrichment + sequence

def enriched_sequence(feeds: Feeds, rows: DataFrame, through: dt.date | None,
                      ahead: R.Neighbours = AHEAD, back: R.Neighbours = BACK, bucket: Column | None = None) -> DataFrame:
    """Fact rows (with ``run``) plus terminal city, owner columns and the card neighbours wanted."""
    return enrich_rows(rows, terminal_timeline(feeds.terminal_feed, through),
                       owner_timeline(feeds, through), ahead, back, bucket)


def bucket_for(look_back: dt.timedelta | None) -> Column | None:
    """None where a run sees little more than a day of each card; else its rows are dealt out by week."""
    return None if look_back is not None and look_back <= dt.timedelta(days=1) else week("trans_date")


def enrich_rows(rows: DataFrame, terminals: DataFrame, owners: DataFrame,
                ahead: R.Neighbours = AHEAD, back: R.Neighbours = BACK, bucket: Column | None = None) -> DataFrame:
    """Join the terminal timeline, add the card neighbours wanted, join the owner timeline.

    ``bucket`` is needed where ``rows`` hold a long sequence of each card and run (see ``with_neighbours``).
    """
    with_city = asof.asof_join(rows, terminals, F.col("terminal"), "terminal_id")
    seq = with_neighbours(with_city, by=["run", "card_num"], order=sequence_order(),
                          bucket=bucket, ahead=ahead, back=back)
    owned = asof.asof_join(seq, owners, F.col("card_num"), "card_key")
    listed = F.coalesce(F.col("blacklisted_since") <= F.col("run"), F.lit(False))
    return owned.withColumn("blacklisted", listed)


def timelines_from_histories(cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                             terminals: DataFrame, blacklist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Terminal and owner timelines from stored history tables and the blacklist fact."""
    def iv(rows, key):
        return scd2.intervals_from_rows(rows, key)

    term = iv(terminals, "terminal_id").select(
        "terminal_id", "terminal_city", F.col("effective_from").alias("terminal_from"),
        "iv_from", "iv_to", "d_lo", "d_hi")
    card = iv(cards, "card_num").select(
        F.rtrim("card_num").alias("card_key"), "account_num",
        F.col("effective_from").alias("card_from"), F.col("deleted_flg").alias("card_deleted"),
        "iv_from", "iv_to", "d_lo", "d_hi")
    return term, _chain(card, iv(accounts, "account_num"), iv(clients, "client_id"), blacklist)


def _chain(cards: DataFrame, accounts: DataFrame, clients: DataFrame,
           blacklist: DataFrame) -> DataFrame:
    chain = asof.intersect_timelines(cards, accounts, "account_num", "account_num", {
        "valid_to": "account_valid_to", "client": "client", "effective_from": "account_from"})
    chain = asof.intersect_timelines(chain, clients, "client", "client_id", {
        "client_id": "client_id", "last_name": "last_name", "first_name": "first_name",
        "patronymic": "patronymic", "passport_num": "passport_num",
        "passport_valid_to": "passport_valid_to", "phone": "phone",
        "effective_from": "client_from"})
    listed = blacklist.groupBy("passport_num").agg(F.min("batch_date").alias("blacklisted_since"))
    return chain.join(listed, "passport_num", "left")


# ---------------------------------------------------------------- labels

def classify(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """``event_type``: the first rule that holds, in priority order, else null."""
    return df.withColumn("event_type", R.first_label(R.standard_rules() if rules is None else rules))


def in_scope(df: DataFrame) -> DataFrame:
    return df.where(F.col("trans_date") >= batch_ts())


def report_columns(df: DataFrame, report_ts: dt.datetime | None) -> list[Column]:
    stamp = F.lit(report_ts).cast("timestamp_ntz") if report_ts is not None else F.localtimestamp()
    return [F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
            full_name().alias("fio"), F.col("phone"), F.col("event_type"),
            stamp.alias("report_dt")]


# ---------------------------------------------------------------- jobs

def enrich_as_of(feeds: Feeds, day: dt.date) -> DataFrame:
    """Every fact row loaded by ``day`` with the versions in effect at its time."""
    rows = fact_rows_for_day(transaction_fact(feeds.txn_feed), day)
    return enriched_sequence(feeds, rows, day, ahead={}, back={}).select(*ENRICH_COLUMNS)


def card_sequence(feeds: Feeds, day: dt.date) -> DataFrame:
    """Neighbours of each transaction in its card's time order."""
    rows = fact_rows_for_day(transaction_fact(feeds.txn_feed), day)
    seq = enriched_sequence(feeds, rows, day, bucket=week("trans_date"))
    return seq.select(
        "trans_id", "trans_date", "card_num", "next_trans_date",
        F.col("next_terminal_city").alias("next_city"), "prev_trans_date", "prev_amt",
        F.col("prev_oper_result").alias("prev_result"), "prev2_trans_date", "prev2_amt",
        F.col("prev2_oper_result").alias("prev2_result"))


def _rule_rows(feeds: Feeds, day: dt.date, label: str, ahead: R.Neighbours | None = None) -> DataFrame:
    rule = next(r for r in R.standard_rules() if r.label == label)
    rows = fact_rows_for_day(transaction_fact(feeds.txn_feed), day)
    return enriched_sequence(feeds, rows, day, R.merged(rule.ahead, ahead or {}), rule.back, week("trans_date")).where(rule.holds())


def rule_city_hop(feeds: Feeds, day: dt.date) -> DataFrame:
    return _rule_rows(feeds, day, CITY_HOP).select(
        "trans_id", "trans_date", "card_num", "terminal_city",
        F.col("next_terminal_city").alias("next_city"), "next_trans_date")


def rule_invalid_passport(feeds: Feeds, day: dt.date) -> DataFrame:
    return _rule_rows(feeds, day, INVALID_PASSPORT).select(
        "trans_id", "trans_date", "card_num", "passport_num", "blacklisted", "passport_valid_to")


def rule_invalid_account(feeds: Feeds, day: dt.date) -> DataFrame:
    return _rule_rows(feeds, day, INVALID_ACCOUNT).select(
        "trans_id", "trans_date", "card_num", "account_valid_to")


def rule_amount_probing(feeds: Feeds, day: dt.date) -> DataFrame:
    return _rule_rows(feeds, day, AMOUNT_PROBING).select(
        "trans_id", "trans_date", "card_num", "amt", "prev2_trans_date")


def city_hop_pairs(feeds: Feeds, day: dt.date) -> DataFrame:
    """Both legs of every quick change of city, with the minutes between them."""
    rows = _rule_rows(feeds, day, CITY_HOP, AHEAD)
    minutes = (wall_seconds(F.col("next_trans_date")) - wall_seconds(F.col("trans_date"))) / 60.0
    return rows.select(
        "card_num", F.col("trans_id").alias("from_trans_id"), F.col("trans_date").alias("from_time"),
        F.col("next_trans_id").alias("to_trans_id"), F.col("next_trans_date").alias("to_time"),
        F.col("terminal_city").alias("from_city"), F.col("next_terminal_city").alias("to_city"),
        F.col("terminal").alias("from_terminal"), F.col("next_terminal").alias("to_terminal"),
        minutes.cast("double").alias("minutes_apart"))


def run_days_of(feeds: Feeds) -> DataFrame:
    """Batch days with a transaction file, from the file names alone (one row per day)."""
    return batch_days(feeds.txn_feed)


def labelled_in_scope(feeds: Feeds, day: dt.date | None = None, rules: Sequence[Rule] | None = None,
                      neighbours_for: Sequence[Rule] = ()) -> DataFrame:
    """Enriched, labelled, in-scope rows of one run (``day``) or of every run (None).

    The rows also carry the neighbours that the rules in ``neighbours_for`` need.
    """
    rules = R.standard_rules() if rules is None else rules
    every = [*rules, *neighbours_for]
    ahead, back, span = R.merged(*[r.ahead for r in every]), R.merged(*[r.back for r in every]), R.look_back(every)
    fact = transaction_fact(feeds.txn_feed)
    if day is not None:
        rows = fact_rows_for_day(fact, day, span)
    else:
        rows = fact_rows_for_all_runs(fact, run_days_of(feeds), span, max(back, default=0))
    # of rows that count without a limit in time, every run of all has only the last few
    bucket = None if day is None and span is None else bucket_for(span)
    return in_scope(classify(enriched_sequence(feeds, rows, day, ahead, back, bucket), rules))


def fraud_report(feeds: Feeds, day: dt.date, report_ts: dt.datetime | None = None,
                 rules: Sequence[Rule] | None = None) -> DataFrame:
    """The fraud report of batch day ``day``: in-scope transactions with their first rule."""
    rows = labelled_in_scope(feeds, day, rules).where(F.col("event_type").isNotNull())
    return rows.select(*report_columns(rows, report_ts))


def fraud_report_all_batches(feeds: Feeds, report_ts: dt.datetime | None = None,
                             rules: Sequence[Rule] | None = None) -> DataFrame:
    """The report of every batch day in one job, each day seeing only what was loaded by then.

    ``rules`` is the bank's own ordered list; the standard one by default.
    """
    rows = labelled_in_scope(feeds, None, rules).where(F.col("event_type").isNotNull())
    return rows.select(F.col("run").alias("batch_date"), *report_columns(rows, report_ts))


def rule_threshold_backtest(feeds: Feeds, city_minutes: Sequence[int] = (30, 60, 120),
                            probing_minutes: Sequence[int] = (10, 20, 40)) -> DataFrame:
    """Reported rows per rule, over all batch days, for every pair of time windows.

    The transactions are enriched once; each pair of windows labels the same rows again.
    """
    pairs = {(c, p): R.standard_rules(dt.timedelta(minutes=c), dt.timedelta(minutes=p)) for c in city_minutes for p in probing_minutes}
    rows = labelled_in_scope(feeds, None, neighbours_for=[r for rules in pairs.values() for r in rules])
    labels = [r.label for r in R.standard_rules()]
    rows = rows.select(*[R.first_label(rules).alias(f"t{k}") for k, rules in enumerate(pairs.values())])
    counts = rows.agg(*[F.count(F.when(F.col(f"t{k}") == label, 1)).alias(f"n{k}_{i}") for k in range(len(pairs)) for i, label in enumerate(labels)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("city_minutes"), F.lit(p).alias("probing_minutes"), F.lit(label).alias("event_type"), F.col(f"n{k}_{i}").alias("n_events"))
        for k, (c, p) in enumerate(pairs) for i, label in enumerate(labels)])))


def rule_overlap_counts(feeds: Feeds) -> DataFrame:
    """Per batch day and rule: in-scope rows each rule flags alone, and after priority."""
    rows = labelled_in_scope(feeds, None)
    aggs, rules = [], R.standard_rules()
    for i, rule in enumerate(rules):
        alone = F.count(F.when(rule.holds(), F.lit(1)))
        labelled = F.count(F.when(F.col("event_type") == rule.label, F.lit(1)))
        aggs += [alone.alias(f"a{i}"), labelled.alias(f"l{i}")]
    per_day = rows.groupBy(F.col("run").alias("batch_date")).agg(*aggs)
    per_day = run_days_of(feeds).join(per_day, "batch_date", "left")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule.label).alias("rule"), F.coalesce(F.col(f"a{i}"), F.lit(0)).alias("n_alone"),
                 F.coalesce(F.col(f"l{i}"), F.lit(0)).alias("n_labelled"))
        for i, rule in enumerate(rules)]))
    return per_day.select("batch_date", stacked.alias("r")).select(
        "batch_date", "r.rule", F.col("r.n_alone").cast("bigint").alias("n_alone"),
        F.col("r.n_labelled").cast("bigint").alias("n_labelled"))


# ---------------------------------------------------------------- every stored version

def _all_versions(feeds: Feeds, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Terminal versions and the card -> account -> client versions, all stored, through ``day``."""
    terms = H.terminal_history(feeds.terminal_feed, day).select(
        "terminal_id", "terminal_city", F.col("effective_from").alias("terminal_from"))
    cards = H.card_history(feeds.card_snap, day).select(
        F.rtrim("card_num").alias("card_key"), "account_num", F.col("effective_from").alias("card_from"))
    accounts = H.account_history(feeds.account_snap, day).select(
        "account_num", F.col("valid_to").alias("account_valid_to"), "client",
        F.col("effective_from").alias("account_from"))
    clients = H.client_history(feeds.client_snap, day).select(
        "client_id", "last_name", "first_name", "patronymic", "passport_num", "passport_valid_to",
        "phone", F.col("effective_from").alias("client_from"))
    listed = blacklist_fact(feeds.blacklist_feed, day).select("passport_num").distinct() \
        .withColumn("blacklisted", F.lit(True))
    wide = (cards.join(accounts, "account_num", "left")
            .join(clients, F.col("client") == F.col("client_id"), "left")
            .join(listed, "passport_num", "left"))
    return terms, wide


def _wide_rows(feeds: Feeds, rows: DataFrame, day: dt.date) -> DataFrame:
    terms, wide = _all_versions(feeds, day)
    j = rows.join(terms, F.col("terminal") == F.col("terminal_id"), "left")
    j = j.join(wide, F.col("card_num") == F.col("card_key"), "left")
    return j.withColumn("blacklisted", F.coalesce("blacklisted", F.lit(False)))


ALL_VERSION_COLUMNS = ENRICH_COLUMNS + ["card_from", "account_from", "client_from", "terminal_from"]


def enrich_all_versions(feeds: Feeds, day: dt.date) -> DataFrame:
    """Every loaded transaction paired with every stored version of its card chain and terminal."""
    rows = fact_rows_for_day(transaction_fact(feeds.txn_feed), day)
    return _wide_rows(feeds, rows, day).select(*ALL_VERSION_COLUMNS)


def fraud_report_all_versions(feeds: Feeds, day: dt.date,
                              report_ts: dt.datetime | None = None) -> DataFrame:
    """The report over the all-versions join: each combination labelled on its own."""
    rows = fact_rows_for_day(transaction_fact(feeds.txn_feed), day, R.look_back(R.standard_rules()))
    wide = _wide_rows(feeds, rows, day)
    order = sequence_order() + [F.asc_nulls_first(c) for c in
                                ("card_from", "account_from", "client_from", "terminal_from")]
    seq = with_neighbours(
        wide, by=["run", "card_num"], order=order, bucket=F.to_date("trans_date"),
        ahead=AHEAD, back=BACK)
    labelled = in_scope(classify(seq)).where(F.col("event_type").isNotNull())
    return labelled.select(*report_columns(labelled, report_ts))
