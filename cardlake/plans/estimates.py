"""Approximate statistics, audit sampling, identity linking and learned card profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.components import connected_components
from cardlake.operators.sketches import bernoulli_sample, heavy_hitters
from cardlake.plans import fraud as FR
from cardlake.plans.ingest import transaction_fact
from cardlake.session import checkpoint_root
from cardlake.sources.tables import Feeds


def approx_distinct_cards_per_terminal(txn_feed: DataFrame, rsd: float = 0.01,
                                       through: dt.date | None = None) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per terminal, exact row counts."""
    fact = transaction_fact(txn_feed, through).where(
        F.col("terminal").isNotNull() & F.col("card_num").isNotNull())
    return fact.groupBy("terminal").agg(
        F.approx_count_distinct("card_num", rsd).cast("double").alias("n_cards_est"),
        F.count(F.lit(1)).alias("n_tx"))


def approx_amount_quantiles(txn_feed: DataFrame, accuracy: int = 10000,
                            through: dt.date | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per operation type."""
    fact = transaction_fact(txn_feed, through).where(F.col("oper_type").isNotNull())
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("oper_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "oper_type", "n", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                            for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_terminals(txn_feed: DataFrame, support: float = 0.01, error: float = 0.001,
                           through: dt.date | None = None) -> DataFrame:
    """Terminals carrying at least ``support`` of all transactions (Misra-Gries, one pass)."""
    fact = transaction_fact(txn_feed, through).where(F.col("terminal").isNotNull())
    return heavy_hitters(fact, "terminal", support, error)


def audit_sample(txn_feed: DataFrame, seed: int = 7, fraction: float = 0.01,
                 through: dt.date | None = None) -> DataFrame:
    """Reproducible one-percent sample of fact rows."""
    return bernoulli_sample(transaction_fact(txn_feed, through), fraction, seed)


def identity_link_components(client_snap: DataFrame) -> DataFrame:
    """Clients linked, directly or through others, by a shared phone or passport number."""
    nodes = client_snap.select(F.col("client_id").alias("id")).distinct()
    edges = None
    for attr in ("phone", "passport_num"):
        holders = client_snap.where(F.col(attr).isNotNull()).select(attr, "client_id").distinct()
        # a star per shared value (every holder to the smallest one), never all pairs
        hub = holders.groupBy(attr).agg(F.min("client_id").alias("hub"))
        star = holders.join(hub, attr).select(F.col("client_id").alias("src"), F.col("hub").alias("dst"))
        edges = star if edges is None else edges.unionByName(star)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("client_id"), F.col("component").alias("component_id"), "component_size")


def card_features(feeds: Feeds, day: dt.date | None = None) -> DataFrame:
    """Per card: spending level, rhythm, time of day and spread over places."""
    fact = transaction_fact(feeds.txn_feed, day).where(F.col("card_num").isNotNull())
    d = day or dt.date(9999, 12, 31)
    rows = FR.fact_rows_for_day(fact, d)
    with_city = FR.asof.asof_join(rows, FR.terminal_timeline(feeds.terminal_feed, day),
                                  F.col("terminal"), "terminal_id")
    hour = F.hour("trans_date")
    daily = with_city.groupBy("card_num", F.to_date("trans_date").alias("day")).agg(
        F.sum(F.when(F.col("oper_result") == "SUCCESS", F.col("amt"))).alias("day_amt"),
        F.count(F.lit(1)).alias("day_n"))
    per_day = daily.groupBy("card_num").agg(
        F.avg(F.log1p(F.coalesce(F.col("day_amt").cast("double"), F.lit(0.0)))).alias("log_daily_amt"),
        F.avg("day_n").cast("double").alias("tx_per_day"),
        F.count(F.lit(1)).cast("double").alias("active_days"))
    per_tx = with_city.groupBy("card_num").agg(
        F.avg(F.log1p(F.col("amt").cast("double"))).alias("log_amt"),
        F.avg(((hour >= 22) | (hour < 6)).cast("double")).alias("night_share"),
        F.avg((F.col("oper_result") == "REJECT").cast("double")).alias("reject_share"),
        F.count_distinct("terminal_city").cast("double").alias("n_cities"),
        F.count_distinct("terminal").cast("double").alias("n_terminals"))
    return per_day.join(per_tx, "card_num")


FEATURES = ["log_daily_amt", "tx_per_day", "active_days", "log_amt", "night_share",
            "reject_share", "n_cities", "n_terminals"]


def card_spend_clusters(feeds: Feeds, k: int = 6, seed: int = 11,
                        day: dt.date | None = None) -> DataFrame:
    """K-means groups of cards with similar spending behaviour (Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    checkpoint_root(feeds.txn_feed.sparkSession)
    feats = card_features(feeds, day).na.fill(0.0, FEATURES).checkpoint()  # one row per card, read for every fit and the result
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(feats)
    out = model.transform(feats)
    return out.select("card_num", F.col("cluster").cast("int"), *FEATURES)


def transaction_anomaly_scores(feeds: Feeds, day: dt.date | None = None) -> DataFrame:
    """How unusual each transaction is for its own card.

    Learned per card from all its transactions: the mean and spread of the log
    amount, how often it uses each city and each hour of the day. The score
    adds the amount's absolute z-score to the surprise (negative log share) of
    the city and the hour.
    """
    fact = transaction_fact(feeds.txn_feed, day).where(F.col("card_num").isNotNull())
    d = day or dt.date(9999, 12, 31)
    rows = FR.fact_rows_for_day(fact, d)
    rows = FR.asof.asof_join(rows, FR.terminal_timeline(feeds.terminal_feed, day),
                             F.col("terminal"), "terminal_id")
    rows = rows.withColumn("_la", F.log1p(F.col("amt").cast("double"))).withColumn(
        "_hour", F.hour("trans_date"))
    card = rows.groupBy("card_num").agg(F.count(F.lit(1)).alias("_n"), F.avg("_la").alias("_mu"),
                                        F.stddev_pop("_la").alias("_sd"))
    city = rows.groupBy("card_num", "terminal_city").agg(F.count(F.lit(1)).alias("_nc"))
    hour = rows.groupBy("card_num", "_hour").agg(F.count(F.lit(1)).alias("_nh"))
    # a terminal without a known city is a place of its own
    city = city.select(F.col("card_num").alias("_card"), F.col("terminal_city").alias("_city"), "_nc")
    j = (rows.join(card, "card_num")
         .join(city, (F.col("card_num") == F.col("_card")) & F.col("terminal_city").eqNullSafe(F.col("_city")), "left")
         .join(hour, ["card_num", "_hour"], "left"))
    z = F.abs(F.col("_la") - F.col("_mu")) / F.greatest(F.col("_sd"), F.lit(0.1))
    city_share = F.coalesce(F.col("_nc"), F.lit(0)) / F.col("_n")
    hour_share = F.col("_nh") / F.col("_n")
    surprise = -F.log(F.greatest(city_share, F.lit(1e-6))) - F.log(F.greatest(hour_share, F.lit(1e-6)))
    return j.select("trans_id", "trans_date", "card_num", "amt", "terminal_city",
                    z.alias("amount_z"), city_share.cast("double").alias("city_share"),
                    hour_share.cast("double").alias("hour_share"),
                    (z + surprise).alias("score"), F.col("_n").alias("card_history_rows"))
