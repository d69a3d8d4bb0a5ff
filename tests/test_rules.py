"""Rules passed in by the caller, and neighbours at any distance, against plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlake import entrypoints as E
from cardlake.operators.sequence import with_neighbours
from cardlake.plans import fraud as FR
from cardlake.plans import rules as R
from tests.conftest import data_dir

STAMP = dt.datetime(2025, 3, 29)


def card_rows(seed, many=400):
    """Made-up transactions of few cards over few days, with ties in time."""
    rng = random.Random(seed)
    start = dt.datetime(2025, 3, 1, 22)
    return [(i, rng.choice(["a", "a", "a", "b", "c", None]), start + dt.timedelta(minutes=5 * rng.randint(0, 900)), rng.randint(1, 40),
             rng.choice(["REJECT", "REJECT", "SUCCESS", None])) for i in range(many)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "id int, card string, trans_date timestamp_ntz, amt int, oper_result string").repartition(7)


def in_order(rows):
    cards = {}
    for r in sorted((r for r in rows if r[1] is not None), key=lambda r: (r[2], r[0])):
        cards.setdefault(r[1], []).append(r)
    return cards


def test_neighbours_at_any_distance(spark):
    rows = card_rows(1)
    seq = with_neighbours(frame(spark, rows), by=["card"], order=[F.asc("trans_date"), F.asc("id")], bucket=F.to_date("trans_date"),
                          ahead={1: ["id"], 5: ["id"]}, back={2: ["amt"], 4: ["id"]})
    expected = {r[0]: (None,) * 4 for r in rows}
    for card in in_order(rows).values():
        at = lambda k, c: card[k][c] if 0 <= k < len(card) else None
        expected |= {r[0]: (at(k + 1, 0), at(k + 5, 0), at(k - 2, 3), at(k - 4, 0)) for k, r in enumerate(card)}
    assert {r["id"]: (r["next_id"], r["next5_id"], r["prev2_amt"], r["prev4_id"]) for r in seq.collect()} == expected


def test_tied_rows_are_neither_lost_nor_doubled(spark):
    rows = [(i, "a", dt.datetime(2025, 3, 1 + i % 2), 1, "REJECT") for i in range(60)]
    seq = with_neighbours(frame(spark, rows), by=["card"], order=[F.asc("trans_date")], bucket=F.to_date("trans_date"), back={1: ["id"]})
    found = seq.collect()
    assert sorted(r["id"] for r in found) == list(range(60))
    assert len({r["prev_id"] for r in found}) == 60  # every row follows another one, but for the first


@pytest.mark.parametrize("rejects", [1, 3])
def test_probing_with_other_lengths_equals_plain_python(spark, rejects):
    rows, within = card_rows(2, 8000), dt.timedelta(hours=3)
    rule = R.amount_probing(rejects, within)
    seq = with_neighbours(frame(spark, rows), by=["card"], order=[F.asc("trans_date"), F.asc("id")], bucket=F.to_date("trans_date"), back=rule.back)
    expected = set()
    for card in in_order(rows).values():
        for k in range(rejects, len(card)):
            run = card[k - rejects : k + 1]
            if ([r[4] for r in run] == ["REJECT"] * rejects + ["SUCCESS"] and all(a[3] > b[3] for a, b in zip(run, run[1:]))
                    and run[-1][2] - run[0][2] < within):
                expected.add(run[-1][0])
    assert expected and {r["id"] for r in seq.where(rule.holds()).collect()} == expected


def bag(df):
    return Counter(tuple(r) for r in df.drop("report_dt").collect())


def test_own_rules(spark, feeds_odd):
    own = [R.deleted_card(), *R.standard_rules(), R.repeated_rejects(3)]
    every = bag(E.fraud_report_own_rules(spark, data_dir("odd")))
    standard = bag(FR.fraud_report_all_batches(feeds_odd, STAMP))
    assert {r[-1] for r in every} >= {"deleted card", "repeated rejects"}
    # One day alone reads all its earlier rows; all days together carry only the last ones along.
    for day in (dt.date(2025, 3, 2), dt.date(2025, 3, 17)):
        assert bag(FR.fraud_report(feeds_odd, day, STAMP, own)) == Counter({r[1:]: n for r, n in every.items() if r[0] == day})
    # A rule at the end only adds rows; no rules report nothing.
    more = bag(FR.fraud_report_all_batches(feeds_odd, STAMP, [*R.standard_rules(), R.repeated_rejects(3)]))
    assert not standard - more and {r[-1] for r in more - standard} == {"repeated rejects"}
    assert not bag(FR.fraud_report_all_batches(feeds_odd, STAMP, []))


def test_backtest_counts_the_reports_under_each_pair_of_windows(spark, feeds_odd):
    rows = {tuple(r)[:3]: r["n_events"] for r in FR.rule_threshold_backtest(feeds_odd).collect()}
    assert len(rows) == 36
    for city, probing in ((60, 20), (120, 40)):
        rules = R.standard_rules(dt.timedelta(minutes=city), dt.timedelta(minutes=probing))
        labels = Counter(r["event_type"] for r in FR.fraud_report_all_batches(feeds_odd, STAMP, rules).collect())
        assert {label: rows[city, probing, label] for label in (r.label for r in rules)} == {r.label: labels[r.label] for r in rules}


def test_short_groups_cross_the_cluster_once_with_the_same_neighbours(spark):
    rows = frame(spark, card_rows(3))
    wanted = {"by": ["card"], "order": [F.asc("trans_date"), F.asc("id")], "ahead": {1: ["id"]}, "back": {2: ["amt"]}}
    whole, dealt = with_neighbours(rows, bucket=None, **wanted), with_neighbours(rows, bucket=F.to_date("trans_date"), **wanted)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted(map(str, whole.collect())) == sorted(map(str, dealt.collect()))
