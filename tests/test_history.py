"""Histories replayed in one job equal the nightly rules applied day by day."""

import datetime as dt
from collections import Counter

import pytest

from cardlake.plans import history as H
from cardlake.plans import ingest as I
from tests.conftest import data_dir
from tests.literal_model import Model, blacklist_increment, flatten, source_history, terminal_history


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def model_bag(rows_, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows_)


HIST = ["effective_from", "effective_to", "deleted_flg"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("through", [None, dt.date(2025, 3, 9)])
def test_source_histories_match_model(spark, folder, through):
    from cardlake.sources.tables import load_feeds
    feeds = load_feeds(spark, data_dir(folder))
    m = Model(data_dir(folder))
    cards, _ = source_history(m.card_snap, "card_num", "card_num", ["account_num"],
                              {"account_num": "account"}, through)
    cols = ["card_num", "account_num"] + HIST
    assert bag(H.card_history(feeds.card_snap, through), cols) == model_bag(flatten(cards, "card_num"), cols)
    accounts, _ = source_history(m.account_snap, "account", "account_num", ["valid_to", "client"],
                                 None, through)
    cols = ["account_num", "valid_to", "client"] + HIST
    assert bag(H.account_history(feeds.account_snap, through), cols) == \
        model_bag(flatten(accounts, "account_num"), cols)
    attrs = ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
             "passport_valid_to", "phone"]
    clients, _ = source_history(m.client_snap, "client_id", "client_id", attrs, None, through)
    cols = ["client_id"] + attrs + HIST
    assert bag(H.client_history(feeds.client_snap, through), cols) == \
        model_bag(flatten(clients, "client_id"), cols)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("tracked", [False, True])
def test_terminal_histories_match_model(spark, folder, tracked):
    from cardlake.sources.tables import load_feeds
    feeds = load_feeds(spark, data_dir(folder))
    m = Model(data_dir(folder))
    cols = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"] + HIST
    expected = model_bag(flatten(terminal_history(m.terminal_feed, tracked), "terminal_id"), cols)
    job = H.terminal_history_tracked if tracked else H.terminal_history
    assert bag(job(feeds.terminal_feed), cols) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extracts_and_blacklist_increment(spark, folder):
    from cardlake.sources.tables import load_feeds
    feeds = load_feeds(spark, data_dir(folder))
    m = Model(data_dir(folder))
    _, extracts = source_history(m.card_snap, "card_num", "card_num", ["account_num"],
                                 {"account_num": "account"})
    expected = Counter((d, r["card_num"], r["account"], r["create_dt"], r["update_dt"]) for d, r in extracts)
    got = bag(I.change_extract(feeds.card_snap, "cards"),
              ["batch_date", "card_num", "account_num", "create_dt", "update_dt"])
    assert got == expected
    got = bag(I.blacklist_increment(feeds.blacklist_feed), ["batch_date", "entry_dt", "passport_num"])
    assert got == Counter(blacklist_increment(m.blacklist_feed))


def test_integrity_check_is_empty(feeds_odd):
    f = feeds_odd
    assert H.history_integrity_check(f.card_snap, f.account_snap, f.client_snap,
                                     f.terminal_feed).count() == 0


def test_vanished_keys_are_the_tombstones(feeds_small):
    f = feeds_small
    v = H.vanished_keys(f.account_snap, f.card_snap, f.client_snap, f.terminal_feed)
    tomb = H.card_history(f.card_snap).where("deleted_flg = 1").count()
    assert v.where("dimension = 'card'").count() == tomb


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_client_as_of_takes_latest_start_at_or_before(spark, folder):
    """Per client: the stored version with the latest start at or before the time, else the first."""
    from cardlake.sources.tables import load_feeds

    feeds = load_feeds(spark, data_dir(folder))
    stored = H.client_history(feeds.client_snap).collect()
    cols = ["client_id", *H.CLIENT.attrs, "deleted_flg"]
    starts = sorted({r["effective_from"] for r in stored})
    for at in (starts[0] - dt.timedelta(days=1), starts[len(starts) // 2], starts[-1]):
        by_key = {}
        for r in stored:
            by_key.setdefault(r["client_id"], []).append(r)
        want = Counter()
        for versions in by_key.values():
            versions.sort(key=lambda r: r["effective_from"])
            before = [r for r in versions if r["effective_from"] <= at]
            pick = before[-1] if before else versions[0]
            want[tuple(pick[c] for c in cols)] += 1
        assert bag(H.client_as_of(feeds.client_snap, at), cols) == want


def test_lookup_when_a_change_is_stamped_after_its_client_vanished(spark):
    """The version of March 4 is stored before the tombstone of March 3; all rows are made up for the test."""
    from cardlake.operators.scd2 import in_effect, run_in_range
    from cardlake.sources.tables import FEED_SCHEMAS
    from pyspark.sql import functions as F

    def row(client, phone, changed, day):
        return (client, "Last", "First", None, None, "P" + client, None, phone, dt.datetime(2025, 2, 1), changed, dt.date(2025, 3, day))

    ahead = dt.datetime(2025, 3, 4, 12)
    snap = spark.createDataFrame(
        [row("1", "old", None, 1), row("1", "new", ahead, 2)] + [row("2", "other", None, d) for d in (1, 2, 3, 4)],
        FEED_SCHEMAS["client_snap"])
    february, third, fifth = dt.datetime(2025, 2, 15), dt.datetime(2025, 3, 3, 12), dt.datetime(2025, 3, 5)
    for at, phone, deleted in ((february, "old", 0), (third, "new", 1), (fifth, "new", 0)):
        found = H.client_as_of(snap, at).where("client_id = '1'").collect()
        assert [(r["phone"], r["deleted_flg"]) for r in found] == [(phone, deleted)]

    spans = H.intervals(snap, H.CLIENT, per_run=True).where("client_id = '1'").persist()
    for run, at, want in ((1, third, ("old", 0)), (2, third, ("old", 0)), (2, fifth, ("new", 0)),
                          (3, third, ("new", 1)), (3, fifth, ("new", 0)), (4, february, ("old", 0))):
        found = spans.where(in_effect(F.lit(at).cast("timestamp_ntz"), F.col("iv_from"), F.col("iv_to"))
                            & run_in_range(F.lit(dt.date(2025, 3, run)), F.col("d_lo"), F.col("d_hi"))).collect()
        assert [(r["phone"], r["deleted_flg"]) for r in found] == [want], (run, at)
