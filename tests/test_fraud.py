"""Enrichment, sequence, rules and report against the literal model."""

import datetime as dt
from collections import Counter

import pytest

from cardlake.plans import fraud as FR
from cardlake.sources.tables import load_feeds
from tests.conftest import data_dir
from tests.literal_model import Model

ENRICH = ["trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal", "terminal_city",
          "account_valid_to", "client_id", "last_name", "first_name", "patronymic", "passport_num",
          "passport_valid_to", "phone", "blacklisted"]


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder,day", [("sf0.001", dt.date(2025, 3, 28)), ("odd", dt.date(2025, 3, 28)),
                                        ("odd", dt.date(2025, 3, 10))])
def test_enrich_as_of_matches_model(spark, folder, day):
    feeds = load_feeds(spark, data_dir(folder))
    m = Model(data_dir(folder))
    expected = Counter(tuple(r[c] for c in ENRICH) for r in m.enrich(day))
    assert bag(FR.enrich_as_of(feeds, day), ENRICH) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_card_sequence_matches_model(spark, folder):
    day = dt.date(2025, 3, 28)
    feeds = load_feeds(spark, data_dir(folder))
    m = Model(data_dir(folder))
    cols = ["trans_id", "trans_date", "card_num", "next_trans_date", "next_city", "prev_trans_date",
            "prev_amt", "prev_result", "prev2_trans_date", "prev2_amt", "prev2_result"]
    expected = Counter(tuple(r[c] for c in cols) for r in m.sequence(m.enrich(day)))
    assert bag(FR.card_sequence(feeds, day), cols) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_of_every_day_matches_model(spark, folder):
    feeds = load_feeds(spark, data_dir(folder))
    m = Model(data_dir(folder))
    ts = dt.datetime(2025, 3, 29)
    got_all = FR.fraud_report_all_batches(feeds, ts).collect()
    days = sorted({r["batch_date"] for r in m.valid if r["batch_date"] is not None})
    expected = Counter()
    for d in days:
        expected.update((d,) + row for row in m.report(d))
    got = Counter((r["batch_date"], r["event_dt"], r["passport"], r["fio"], r["phone"], r["event_type"])
                  for r in got_all)
    assert got == expected
    assert all(r["report_dt"] == ts for r in got_all)


@pytest.mark.parametrize("day", [dt.date(2025, 3, 1), dt.date(2025, 3, 15), dt.date(2025, 3, 28)])
def test_single_day_report_matches_model(spark, feeds_odd, day):
    m = Model(data_dir("odd"))
    got = Counter((r["event_dt"], r["passport"], r["fio"], r["phone"], r["event_type"])
                  for r in FR.fraud_report(feeds_odd, day, dt.datetime(2025, 3, 29)).collect())
    assert got == Counter(m.report(day))
