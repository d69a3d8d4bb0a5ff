"""Streams of dropped daily transaction files and the consume-once fact ingest.

The file source remembers every consumed file in its checkpoint, so a file
is loaded once even when dropped again under the same name, and a restarted
query continues where the checkpoint ends. Consumed files can be moved out
of the inbox (``cleanSource=archive``); that move is best-effort and nothing
depends on it.

Each micro-batch writes the rows of each file into its own fact partition
``batch_date=D/source_file=F`` with dynamic overwrite. A micro-batch that is
replayed after a failure therefore rewrites the same partitions instead of
adding rows twice, and the rows of one file never spread over two batch days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.plans import ingest as I
from cardlake.sources.csv_feed import FILE_SCHEMA, TRANSACTION_FILE_GLOB

FACT_SCHEMA = ("trans_id string, trans_date timestamp_ntz, amt decimal(18,2), card_num string, "
               "oper_type string, oper_result string, terminal string, batch_date date, "
               "source_file string")


def transaction_file_stream(spark: SparkSession, inbox: str, files_per_trigger: int = 1,
                            archive_dir: str | None = None) -> DataFrame:
    """Raw feed rows of the files dropped into ``inbox``, oldest first."""
    reader = (spark.readStream.format("csv").schema(FILE_SCHEMA)
              .option("header", "true").option("sep", ";").option("quote", "").option("escape", "")
              .option("encoding", "UTF-8").option("pathGlobFilter", TRANSACTION_FILE_GLOB)
              .option("maxFilesPerTrigger", str(files_per_trigger)))
    if archive_dir is not None:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(inbox).select("*", F.col("_metadata.file_name").alias("file_name"))


def _overwrite_files(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_date", "source_file").parquet(path))


def write_fact_batch(batch: DataFrame, fact_path: str, quarantine_path: str) -> None:
    """One micro-batch: valid rows to the fact, rejected lines to the quarantine."""
    batch = batch.persist()
    try:
        typed = I._typed_feed(batch)
        ok = F.col("trans_date").isNotNull() & F.col("amt").isNotNull()
        _overwrite_files(typed.where(ok).select(*I.FACT_COLUMNS, F.col("file_name").alias("source_file")),
                         fact_path)
        bad = I.transaction_feed_quarantine(batch).withColumn("batch_date", I.tag_to_date("file_name"))
        _overwrite_files(bad.withColumn("source_file", F.col("file_name")), quarantine_path)
    finally:
        batch.unpersist()


def start_fact_ingest(stream: DataFrame, fact_path: str, quarantine_path: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the consume-once ingest of ``stream`` into the fact and quarantine tables."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _id: write_fact_batch(df, fact_path, quarantine_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stream-fed fact in the fact table's columns."""
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path).select(*I.FACT_COLUMNS)
