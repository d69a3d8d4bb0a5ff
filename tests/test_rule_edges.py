"""Rule thresholds, priority, nulls and midnight, on small rows built here.

Every case is one card with its own account and client; the batch day is
2025-03-02 and the file of 2025-03-01 carries the rows marked as the day before.
All names, numbers and passports below are made up for the test.
"""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cardlake.plans import fraud as FR
from cardlake.sources.tables import FEED_SCHEMAS, Feeds

D = dt.date(2025, 3, 2)
Y = dt.date(2025, 3, 1)
TS = dt.datetime(2025, 3, 3)
FAR = dt.datetime(2030, 1, 1)
CITY = {"TA": "Alpha", "TB": "Beta"}

# case -> (transactions, setup); a transaction is (day, time, terminal, amount, result)
CASES = {
    1: ([(D, "10:00:00", "TA", "10", "SUCCESS"), (D, "10:59:59", "TB", "10", "SUCCESS")], {}),
    2: ([(D, "10:00:00", "TA", "10", "SUCCESS"), (D, "11:00:00", "TB", "10", "SUCCESS")], {}),
    3: ([(D, "10:00:00", "TA", "10", "SUCCESS"), (D, "10:10:00", "TA", "10", "SUCCESS"),
         (D, "10:20:00", "TB", "10", "REJECT")], {}),
    4: ([(D, "10:00:00", "TA", "10", "SUCCESS"), (D, "10:10:00", "TX", "10", "SUCCESS"),
         (D, "10:20:00", "TB", "10", "SUCCESS")], {}),
    5: ([(Y, "23:40:00", "TA", "10", "SUCCESS"), (D, "00:10:00", "TB", "10", "SUCCESS")], {}),
    6: ([(D, "10:00:00", "TA", "300", "REJECT"), (D, "10:05:00", "TA", "200", "REJECT"),
         (D, "10:19:59", "TA", "100", "SUCCESS")], {}),
    7: ([(D, "10:00:00", "TA", "300", "REJECT"), (D, "10:05:00", "TA", "200", "REJECT"),
         (D, "10:20:00", "TA", "100", "SUCCESS")], {}),
    8: ([(D, "10:00:00", "TA", "300", "REJECT"), (D, "10:05:00", "TA", "200", "REJECT"),
         (D, "10:10:00", "TA", "200", "SUCCESS")], {}),
    9: ([(D, "09:00:00", "TA", "50", "REJECT"), (D, "10:00:00", "TA", "300", "REJECT"),
         (D, "10:05:00", "TA", "200", "REJECT"), (D, "10:10:00", "TA", "100", "SUCCESS")], {}),
    10: ([(Y, "23:50:00", "TA", "300", "REJECT"), (Y, "23:55:00", "TA", "200", "REJECT"),
          (D, "00:05:00", "TA", "100", "SUCCESS")], {}),
    11: ([(D, "00:00:00", "TA", "10", "REJECT")], {"blacklisted": True}),
    12: ([(D, "10:00:00", "TA", "10", "SUCCESS")],
         {"passport_valid_to": dt.datetime(2025, 3, 2), "valid_to": dt.datetime(2025, 3, 2)}),
    13: ([(D, "10:00:00", "TA", "10", "SUCCESS")], {"passport_valid_to": None}),
    14: ([(D, "10:00:00", "TA", "10", "SUCCESS")], {"valid_to": dt.datetime(2025, 3, 1)}),
    15: ([(D, "10:00:00", "TA", "10", "SUCCESS")],
         {"passport_valid_to": dt.datetime(2025, 3, 1), "valid_to": dt.datetime(2025, 3, 1)}),
    16: ([(D, "10:00:00", "TA", "10", "SUCCESS"), (D, "10:30:00", "TB", "10", "SUCCESS")],
         {"blacklisted": True}),
    17: ([(D, "12:00:00", "TA", "10", "SUCCESS"), (D, "12:30:00", "TB", "10", "SUCCESS")],
         {"patronymic": None, "padded": True}),
}

EXPECTED = {
    (1, 1): "different cities", (3, 2): "different cities", (6, 3): "selection amount",
    (9, 4): "selection amount", (10, 3): "selection amount", (11, 1): "invalid passport",
    (14, 1): "invalid account", (15, 1): "invalid passport", (16, 1): "different cities",
    (16, 2): "invalid passport", (17, 1): "different cities",
}


def build_feeds(spark) -> Feeds:
    txn, cards, accounts, clients, blacklist = [], [], [], [], []
    seq = 0
    for case, (rows, setup) in CASES.items():
        for day, clock, terminal, amount, result in rows:
            seq += 1
            txn.append((f"{seq:012d}", f"{day:%Y-%m-%d} {clock}", amount, f"C{case}", "PAYMENT",
                        result, terminal, f"transactions_{day:%d%m%Y}.csv"))
        card = f"C{case}  " if setup.get("padded") else f"C{case}"
        for snap in (Y, D):
            cards.append((card, f"A{case}", dt.datetime(2024, 1, 1), None, snap))
            accounts.append((f"A{case}", setup.get("valid_to", FAR), f"U{case}",
                             dt.datetime(2024, 1, 1), None, snap))
            clients.append((f"U{case}", f"Last{case}", f"First{case}",
                            setup.get("patronymic", f"Pat{case}"), dt.date(1980, 1, 1),
                            f"P{case:09d}", setup.get("passport_valid_to", FAR), f"tel{case}",
                            dt.datetime(2024, 1, 1), None, snap))
        if setup.get("blacklisted"):
            blacklist.append((dt.date(2024, 12, 1), f"P{case:09d}", f"passport_blacklist_{Y:%d%m%Y}.xlsx"))
    # two unknown cards in two cities: neither may flag the other
    txn.append(("900000000001", f"{D:%Y-%m-%d} 15:00:00", "10", "X1", "PAYMENT", "SUCCESS", "TA",
                f"transactions_{D:%d%m%Y}.csv"))
    txn.append(("900000000002", f"{D:%Y-%m-%d} 15:10:00", "10", "X2", "PAYMENT", "SUCCESS", "TB",
                f"transactions_{D:%d%m%Y}.csv"))
    blacklist.append((dt.date(2024, 12, 2), "P999999999", f"passport_blacklist_{D:%d%m%Y}.xlsx"))
    terminals = [(t, "POS", c, f"street {t}", f"terminals_{d:%d%m%Y}.xlsx")
                 for d in (Y, D) for t, c in CITY.items()]

    def df(rows, name):
        return spark.createDataFrame(rows, FEED_SCHEMAS[name])

    return Feeds(txn_feed=df(txn, "txn_feed"), terminal_feed=df(terminals, "terminal_feed"),
                 blacklist_feed=df(blacklist, "blacklist_feed"), account_snap=df(accounts, "account_snap"),
                 card_snap=df(cards, "card_snap"), client_snap=df(clients, "client_snap"))


def _position(trans_id: str) -> tuple[int, int]:
    seq = int(trans_id)
    for case, (rows, _setup) in CASES.items():
        if seq <= len(rows):
            return case, seq
        seq -= len(rows)
    raise AssertionError(trans_id)


def test_rule_edge_cases(spark):
    feeds = build_feeds(spark)
    rows = FR.labelled_in_scope(feeds, D).where(F.col("event_type").isNotNull()).collect()
    got = {}
    for r in rows:
        assert not r["trans_id"].startswith("9000000000")
        got[_position(r["trans_id"])] = r["event_type"]
    assert got == EXPECTED


def test_report_columns_and_every_day_agree(spark):
    feeds = build_feeds(spark)
    one = FR.fraud_report(feeds, D, TS)
    fio = {r["fio"] for r in one.collect()}
    assert "Last17 First17 " in fio
    assert "Last1 First1 Pat1" in fio
    every = FR.fraud_report_all_batches(feeds, TS).where(F.col("batch_date") == F.lit(D)).drop("batch_date")
    cols = one.columns
    assert Counter(map(tuple, one.select(*cols).collect())) == Counter(map(tuple, every.select(*cols).collect()))
