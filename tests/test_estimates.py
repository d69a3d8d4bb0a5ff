"""Approximate jobs stay inside their error bounds; components equal a union-find."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardlake.operators import sketches
from cardlake.plans import estimates as S
from cardlake.plans.ingest import transaction_fact


def test_distinct_cards_within_six_percent(feeds_mid):
    fact = transaction_fact(feeds_mid.txn_feed).where("terminal is not null and card_num is not null")
    exact = {r["terminal"]: (r["c"], r["n"]) for r in
             fact.groupBy("terminal").agg(F.count_distinct("card_num").alias("c"), F.count("*").alias("n")).collect()}
    for r in S.approx_distinct_cards_per_terminal(feeds_mid.txn_feed).collect():
        c, n = exact[r["terminal"]]
        assert abs(r["n_cards_est"] - c) <= 0.06 * c
        assert r["n_tx"] == n


def test_quantiles_within_rank_error(feeds_mid):
    fact = transaction_fact(feeds_mid.txn_feed).where("oper_type is not null")
    amounts = defaultdict(list)
    for r in fact.select("oper_type", "amt").collect():
        amounts[r["oper_type"]].append(r["amt"])
    for r in S.approx_amount_quantiles(feeds_mid.txn_feed).collect():
        xs = amounts[r["oper_type"]]
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            assert sum(x < v for x in xs) <= math.ceil(q * n + 0.01 * n)
            assert sum(x <= v for x in xs) >= math.floor(q * n - 0.01 * n)


def test_heavy_terminals_bounds(feeds_mid):
    fact = transaction_fact(feeds_mid.txn_feed).where("terminal is not null")
    exact = Counter(r["terminal"] for r in fact.select("terminal").collect())
    n = sum(exact.values())
    got = {r["terminal"]: r["est_count"] for r in S.approx_heavy_terminals(feeds_mid.txn_feed).collect()}
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * n


def test_heavy_hitters_on_a_skewed_column(spark):
    from cardlake.operators.sketches import heavy_hitters
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(7000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "v string").repartition(5)
    got = {r["v"]: r["est_count"] for r in heavy_hitters(df, "v", 0.01, 0.001).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 10


def test_sample_is_reproducible_and_near_one_percent(feeds_mid):
    a = S.audit_sample(feeds_mid.txn_feed, seed=3)
    b = S.audit_sample(feeds_mid.txn_feed.repartition(7), seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    fact = transaction_fact(feeds_mid.txn_feed)
    total = Counter(r["oper_type"] for r in fact.select("oper_type").collect())
    kept = Counter(r["oper_type"] for r in a.select("oper_type").collect())
    for t, n in total.items():
        assert abs(kept[t] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_copies_of_a_row_are_sampled_independently(spark, monkeypatch):
    monkeypatch.setattr(sketches, "COPIES_AT_ONCE", 7_000)
    rows = spark.range(100_000).select(F.lit("x").alias("a"), F.lit(None).cast("int").alias("b"))
    for seed in (1, 2):
        assert abs(sketches.bernoulli_sample(rows, 0.01, seed).count() - 1000) <= 4 * math.sqrt(1000) + 1
    assert sketches.bernoulli_sample(rows, 1.0, 1).count() == 100_000
    assert sketches.bernoulli_sample(rows.limit(0), 0.5, 1).count() == 0


def test_components_equal_union_find(feeds_odd):
    snap = feeds_odd.client_snap.select("client_id", "phone", "passport_num").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for attr in ("phone", "passport_num"):
        first = {}
        for r in snap:
            find(r["client_id"])
            v = r[attr]
            if v is None:
                continue
            if v in first:
                a, b = find(first[v]), find(r["client_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[v] = r["client_id"]
    groups = defaultdict(set)
    for c in parent:
        groups[find(c)].add(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r["client_id"]: (r["component_id"], r["component_size"])
           for r in S.identity_link_components(feeds_odd.client_snap).collect()}
    assert got == expected


def test_unlisted_terminal_is_a_familiar_place_to_a_card_that_always_uses_it(spark):
    """All rows are made up for the test."""
    from tests.test_rule_edges import build_feeds

    rows = {r["trans_id"]: r for r in S.transaction_anomaly_scores(build_feeds(spark)).collect()}
    by_card = defaultdict(list)
    for r in rows.values():
        by_card[r["card_num"]].append(r)
    # card C4 was used in Alpha, at an unlisted terminal, and in Beta
    assert sorted((r["terminal_city"] or "", round(r["city_share"], 3)) for r in by_card["C4"]) == \
        [("", 0.333), ("Alpha", 0.333), ("Beta", 0.333)]


def test_features_of_cards_are_computed_once(feeds_small):
    """Scaling, clustering and the result read stored features, not the transactions."""
    found = S.card_spend_clusters(feeds_small)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    assert found.count() == transaction_fact(feeds_small.txn_feed).where("card_num is not null").select("card_num").distinct().count()


def test_rows_are_dealt_out_before_their_copies_are_counted(spark):
    rows = spark.range(100).select(F.col("id") % 7)
    plan = sketches.bernoulli_sample(rows, 0.5, 1)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.index("Exchange"):]
