"""Scalar column expressions used across the warehouse jobs.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel end of an open history version.
OPEN_DATE = dt.datetime(5999, 12, 1)
def open_ts():
    """The end stamp of an open history version."""
    return F.lit(OPEN_DATE).cast("timestamp_ntz")


def one_day():
    return F.expr("INTERVAL 1 DAY")

# Transaction time as written in the daily files.
TRANS_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Amount with a decimal comma: digits, optionally a comma and one or two digits.
AMOUNT_PATTERN = r"^[0-9]+(,[0-9]{1,2})?\z"
# Date tag DDMMYYYY before the extension of a feed file name.
TAG_PATTERN = r"_([0-9]{8})\.[A-Za-z0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_tag(file_name: str | Column) -> Column:
    """The DDMMYYYY tag of a feed file name as text (null when absent)."""
    tag = F.regexp_extract(col(file_name), TAG_PATTERN, 1)
    return F.when(tag != "", tag)


def tag_to_date(file_name: str | Column) -> Column:
    """The batch day a feed file belongs to, from its DDMMYYYY tag.

    Every feed line asks for it, so it does without a regular expression and a date pattern,
    which take most of the time of reading a large feed.
    """
    name = col(file_name)
    extension = F.substring_index(name, ".", -1)
    tagged = F.substring(name, -F.length(extension) - 10, F.lit(10))  # _DDMMYYYY.
    day = F.concat(F.substring(tagged, 6, 4), F.lit("-"), F.substring(tagged, 4, 2), F.lit("-"), F.substring(tagged, 2, 2))
    # the cast would take a blank or a T for the end of the day
    shaped = tagged.startswith("_") & tagged.endswith(".") & F.substring(tagged, 3, 1).between("0", "9") & (extension != "")
    return F.when(shaped & (F.translate(extension, ascii_letters + digits, "") == ""), day.try_cast("date"))


def batch_days(feed: DataFrame) -> DataFrame:
    """``batch_date`` of a feed's files, one row per day; each file name is parsed once."""
    names = feed.select("file_name").distinct().agg(F.collect_list("file_name").alias("names"))
    days = names.select(F.explode(F.array_distinct(F.transform("names", tag_to_date))).alias("batch_date"))
    return days.where(F.col("batch_date").isNotNull())


def parse_trans_date(text: str | Column) -> Column:
    """A real calendar date-time written exactly as yyyy-MM-dd HH:mm:ss, else null."""
    c = col(text)
    # The cast refuses 30 February and hour 24 and knows no time zone, but takes other
    # shapes too, so the exact one is checked with a pattern first.
    return F.when(c.rlike(TRANS_DATE_PATTERN), c.try_cast("timestamp_ntz"))


def amount_is_valid(text: str | Column) -> Column:
    c = col(text)
    return c.isNotNull() & c.rlike(AMOUNT_PATTERN)


def parse_amount(text: str | Column) -> Column:
    """Decimal-comma text to decimal(18,2); null when not a valid amount."""
    c = col(text)
    return F.when(amount_is_valid(c), F.translate(c, ",", ".").try_cast("decimal(18,2)"))


def change_ts(update_dt: str = "update_dt", create_dt: str = "create_dt") -> Column:
    """When a source row last changed: its update stamp, else its creation stamp."""
    return F.coalesce(F.col(update_dt), F.col(create_dt))


def full_name(last: str = "last_name", first: str = "first_name",
              patronymic: str = "patronymic") -> Column:
    """Three name parts joined by single spaces, a missing part read as empty text."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in (last, first, patronymic)]
    return F.concat_ws(" ", *parts)


def same_value(a: Column, b: Column) -> Column:
    """Null-safe equality: null equals null, text compared exactly."""
    return a.eqNullSafe(b)


def day_start(day: str | Column) -> Column:
    """Midnight of a date, as a naive timestamp."""
    return col(day).cast("timestamp_ntz")


def week(time: str | Column) -> Column:
    """The Monday of a time's week: a share of a long sequence that holds many rows of an ordinary card, but not all of a busy one."""
    return F.trunc(col(time), "week")


def wall_seconds(time: Column) -> Column:
    """Whole seconds from the start of 1970 to a timestamp without time zone, by its own clock in any session."""
    in_day = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.unix_date(F.to_date(time)).cast("long") * 86400 + in_day
