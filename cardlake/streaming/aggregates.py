"""Streaming hourly terminal totals and transaction-id de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.plans import ingest as I

HOURLY_SCHEMA = ("terminal string, window_start timestamp_ntz, n_tx long, total_amt decimal(28,2), "
                 "n_reject long, batch_id long")


def typed_rows(stream: DataFrame) -> DataFrame:
    """Valid, typed rows of a raw feed stream."""
    return I.transaction_feed_ingest(stream)


def start_terminal_hourly(stream: DataFrame, sink: str, checkpoint: str,
                          lateness: str = "3 days 1 hour") -> StreamingQuery:
    """Hourly totals per terminal; windows stay open for rows up to ``lateness`` late.

    Runs in update mode: each micro-batch writes the windows it changed into
    its own ``batch_id=N`` folder (overwritten if the batch is replayed). The
    watermark lets Spark drop the state of windows that can no longer change.
    """
    rows = typed_rows(stream).where(F.col("terminal").isNotNull()) \
        .withColumn("_ts", F.col("trans_date").cast("timestamp"))
    agg = (rows.withWatermark("_ts", lateness)
           .groupBy("terminal", F.window("_ts", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("n_tx"), F.sum("amt").cast("decimal(28,2)").alias("total_amt"),
                F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("n_reject")))

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.select("terminal", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                        "n_tx", "total_amt", "n_reject")
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def read_terminal_hourly(spark: SparkSession, sink: str) -> DataFrame:
    """Latest value of every window written by the hourly stream."""
    rows = spark.read.schema(HOURLY_SCHEMA).parquet(sink)
    w = Window.partitionBy("terminal", "window_start").orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def start_dedup(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Pass each transaction id once, at its first arrival; seen ids live in the state store.

    Files should be fed one per trigger in date order, so the first arrival is
    the earliest batch day. The file sink commits each batch exactly once.
    """
    rows = typed_rows(stream).dropDuplicates(["trans_id"])
    return (rows.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())
