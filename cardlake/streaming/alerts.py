"""Streaming fraud alerts that stay exact when rows arrive late or out of order.

A late row can change the neighbours of rows already seen, so alerts cannot
simply be appended. Both rules look at most one hour ahead and twenty
minutes back, so a row of day D can only change the alerts of rows on days
D-1 to D+1. Each micro-batch therefore

1. appends its rows to the stream's own fact store (per source file, replay-safe),
2. recomputes the alerts of the days it touched, plus one day on each side,
   from the stored rows of those days and one more day of context on each side,
3. overwrites exactly those days' partitions of the alert store.

The per-card state is the stored fact itself, read back only for the days a
batch touches; the recomputation uses the skew-safe neighbour window, so a
busy card does not become one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.columns import week
from cardlake.operators import asof
from cardlake.operators.sequence import with_neighbours
from cardlake.plans import fraud as FR
from cardlake.plans import ingest as I
from cardlake.plans import rules as R
from cardlake.streaming.files import read_fact, write_fact_batch

RULES = {"city_hop": R.city_hop, "amount_probing": R.amount_probing}


def _alert_columns(rule: str) -> list[Column]:
    if rule == "city_hop":
        return [F.col("trans_id"), F.col("trans_date"), F.col("card_num"), F.col("terminal_city"),
                F.col("next_terminal_city").alias("next_city"), F.col("next_trans_date")]
    return [F.col("trans_id"), F.col("trans_date"), F.col("card_num"), F.col("amt"),
            F.col("prev2_trans_date")]


def rule_rows(fact: DataFrame, terminals: DataFrame, rule: str) -> DataFrame:
    """Rows of ``fact`` that break ``rule``, with the columns of its alert."""
    rows = fact.withColumn("run", F.lit(None).cast("date"))
    with_city = asof.asof_join(rows, terminals, F.col("terminal"), "terminal_id")
    test = RULES[rule]()
    seq = with_neighbours(with_city, by=["card_num"], order=FR.sequence_order(),
                          bucket=week("trans_date"), ahead=test.ahead, back=test.back)
    return seq.where(test.holds()).select(*_alert_columns(rule))


def day_markers(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    """One row per day; made by Spark itself, as rows of Python objects would start Python workers."""
    return spark.range(1).select(F.explode(F.array(*map(F.lit, days))).alias("alert_day"))


def refresh_alerts(spark: SparkSession, fact_path: str, alerts_path: str, terminals: DataFrame,
                   rule: str, days: list[dt.date]) -> None:
    """Recompute and overwrite the alert partitions of ``days`` (and their neighbours)."""
    if not days:
        return
    touched = sorted({d + dt.timedelta(days=k) for d in days for k in (-1, 0, 1)})
    context = sorted({d + dt.timedelta(days=k) for d in touched for k in (-1, 0, 1)})
    fact = read_fact(spark, fact_path).where(F.to_date("trans_date").isin(context))
    alerts = rule_rows(fact, terminals, rule).withColumn("alert_day", F.to_date("trans_date")) \
        .where(F.col("alert_day").isin(touched))
    # an empty day still has to replace its old partition, so every touched day gets a marker row
    out = alerts.unionByName(day_markers(spark, touched), allowMissingColumns=True).withColumn(
        "is_alert", F.col("trans_id").isNotNull() | F.col("trans_date").isNotNull())
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("alert_day").parquet(alerts_path))


def start_rule_alerts(stream: DataFrame, terminals: DataFrame, fact_path: str, quarantine_path: str,
                      alerts_path: str, checkpoint: str, rule: str) -> StreamingQuery:
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_fact_batch(batch, fact_path, quarantine_path)
            typed = I.transaction_feed_ingest(batch)
            days = [r[0] for r in typed.select(F.to_date("trans_date")).distinct().collect()]
            refresh_alerts(spark, fact_path, alerts_path, terminals, rule, days)
        finally:
            batch.unpersist()

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
            .trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, alerts_path: str, rule: str) -> DataFrame:
    return spark.read.parquet(alerts_path).where("is_alert").select(*_names(rule))


def _names(rule: str) -> list[str]:
    if rule == "city_hop":
        return ["trans_id", "trans_date", "card_num", "terminal_city", "next_city", "next_trans_date"]
    return ["trans_id", "trans_date", "card_num", "amt", "prev2_trans_date"]
