"""Weekly hotspot terminals: the Spark job against a plain-Python count.

Terminals and times below are made up for the test; they include a null
terminal, a Sunday-to-Monday week edge and a week with no reported rows.
"""

import datetime as dt
from collections import Counter

import pytest

from cardlake.plans import activity as A

SCHEMA = "terminal string, trans_date timestamp_ntz"


def ts(day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute)


# 2025-03-02 is a Sunday and 2025-03-03 a Monday
TRAFFIC = ([("T1", ts(2, 23, 59))] * 2 + [("T1", ts(3, 0, 0))] * 3 + [("T2", ts(3))] * 10
           + [("T3", ts(4))] * 40 + [(None, ts(4))] * 5 + [("T4", ts(12))] * 7
           + [("T2", ts(1))] * 6 + [("T3", ts(1))] * 2)
REPORTED = ([("T1", ts(3, 0, 0))] * 3 + [("T2", ts(3))] * 2 + [("T3", ts(4))] * 2
            + [(None, ts(4))] * 4 + [("T1", ts(2, 23, 59))] * 2 + [("T3", ts(1))] * 2)


def brute_force(traffic, reported, min_lift, min_reported):
    def week(t):
        return (t - dt.timedelta(days=t.weekday())).date()

    tx = Counter((week(t), term) for term, t in traffic if term is not None)
    rep = Counter((week(t), term) for term, t in reported if term is not None)
    week_tx, week_rep = Counter(), Counter()
    for (w, _), n in tx.items():
        week_tx[w] += n
    for (w, _), n in rep.items():
        week_rep[w] += n
    out = {}
    for (w, term), n_rep in rep.items():
        n_tx = tx.get((w, term))
        if not n_tx:
            continue
        lift = (n_rep / week_rep[w]) / (n_tx / week_tx[w])
        if lift >= min_lift and n_rep >= min_reported:
            out[(w, term)] = (n_tx, n_rep, lift)
    return out


@pytest.mark.parametrize("min_lift,min_reported", [(3.0, 2), (1.0, 1), (0.0, 3)])
def test_hotspots_match_brute_force(spark, min_lift, min_reported):
    got = A.terminal_hotspots(spark.createDataFrame(TRAFFIC, SCHEMA),
                              spark.createDataFrame(REPORTED, SCHEMA), min_lift, min_reported).collect()
    want = brute_force(TRAFFIC, REPORTED, min_lift, min_reported)
    assert {(r["week"], r["terminal"]) for r in got} == set(want)
    for r in got:
        n_tx, n_rep, lift = want[(r["week"], r["terminal"])]
        assert (r["n_tx"], r["n_reported"]) == (n_tx, n_rep)
        assert r["lift"] == pytest.approx(lift)


def test_hotspots_on_feeds_count_each_loaded_row_once(feeds_odd, feeds_small):
    for feeds in (feeds_odd, feeds_small):
        rows = A.terminal_fraud_hotspots(feeds, min_lift=0.0, min_reported=1).collect()
        assert rows, "every reported transaction with a terminal gives a row at lift 0"
        assert all(r["n_reported"] <= r["n_tx"] for r in rows)
        assert all(r["lift"] > 0 for r in rows)
