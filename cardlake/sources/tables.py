"""The six daily feeds of the warehouse and how to load them from a landing folder.

A landing folder holds one Parquet table per feed. The three file feeds carry
the name of the file each row came from (``file_name``); the three source
dumps carry the day of the dump (``snapshot_dt``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the feeds, column order as delivered.
TXN_FEED_SCHEMA = (
    "trans_id string, transaction_date string, amount string, card_num string, "
    "oper_type string, oper_result string, terminal string, file_name string"
)
TERMINAL_FEED_SCHEMA = (
    "terminal_id string, terminal_type string, terminal_city string, "
    "terminal_address string, file_name string"
)
BLACKLIST_FEED_SCHEMA = "entry_dt date, passport_num string, file_name string"
ACCOUNT_SNAP_SCHEMA = (
    "account string, valid_to timestamp_ntz, client string, create_dt timestamp_ntz, "
    "update_dt timestamp_ntz, snapshot_dt date"
)
CARD_SNAP_SCHEMA = (
    "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz, "
    "snapshot_dt date"
)
CLIENT_SNAP_SCHEMA = (
    "client_id string, last_name string, first_name string, patronymic string, "
    "date_of_birth date, passport_num string, passport_valid_to timestamp_ntz, phone string, "
    "create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_dt date"
)

FEED_SCHEMAS = {
    "txn_feed": TXN_FEED_SCHEMA,
    "terminal_feed": TERMINAL_FEED_SCHEMA,
    "blacklist_feed": BLACKLIST_FEED_SCHEMA,
    "account_snap": ACCOUNT_SNAP_SCHEMA,
    "card_snap": CARD_SNAP_SCHEMA,
    "client_snap": CLIENT_SNAP_SCHEMA,
}


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns, by name, cast to the declared types."""
    fields = [f.strip().split(" ", 1) for f in ddl.split(",")]
    return df.select(*[F.col(name).cast(typ.strip()).alias(name) for name, typ in fields])


@dataclass(frozen=True)
class Feeds:
    """All inputs of the warehouse, as DataFrames with the declared schemas."""

    txn_feed: DataFrame
    terminal_feed: DataFrame
    blacklist_feed: DataFrame
    account_snap: DataFrame
    card_snap: DataFrame
    client_snap: DataFrame

    def with_(self, **kwargs) -> "Feeds":
        return replace(self, **kwargs)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table ``<root>/<name>.parquet`` with its declared schema."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return conform(df, FEED_SCHEMAS[name]) if name in FEED_SCHEMAS else df


def load_feeds(spark: SparkSession, root: str) -> Feeds:
    """The six feeds of a landing folder."""
    return Feeds(**{name: read_table(spark, root, name) for name in FEED_SCHEMAS})
