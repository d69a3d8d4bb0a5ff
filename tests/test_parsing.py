"""Feed values at the edge of what is valid."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.functions.columns import parse_amount, parse_trans_date
from cardlake.plans.activity import dormant_card_reactivation
from cardlake.plans.fraud import fact_rows_for_all_runs


def test_amounts(spark):
    cases = {"00000000000000000012,50": Decimal("12.50"), "5000": Decimal("5000.00"), "12,50\n": None, "12.50": None,
             "9" * 17: None, ",5": None, "": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "a string").select("a", parse_amount("a").alias("v")).collect()
    assert {r["a"]: r["v"] for r in rows} == cases


def test_times_do_not_depend_on_the_session_time_zone(spark):
    cases = {"2025-03-09 02:30:00": dt.datetime(2025, 3, 9, 2, 30), "2025-02-30 10:00:00": None, "2025-03-01 24:00:00": None,
             "2025-3-01 10:00:00": None, "2025-03-01 10:00:00\n": None, None: None}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(k,) for k in cases], "a string").select("a", parse_trans_date("a").alias("v")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r["a"]: r["v"] for r in rows} == cases


def test_every_repeat_of_a_return_counts(spark):
    line = lambda day, trans: (trans, f"2025-03-{day:02d} 10:00:00", "1,00", "c", "PAYMENT", "SUCCESS", "t", "transactions_28032025.csv")
    feed = spark.createDataFrame([line(1, "a"), line(20, "b"), line(20, "b"), line(21, "d")],
                                 "trans_id string, transaction_date string, amount string, card_num string, oper_type string, "
                                 "oper_result string, terminal string, file_name string")
    assert [(r["trans_id"], r["gap_days"]) for r in dormant_card_reactivation(feed).collect()] == [("b", 19)] * 2


def test_a_row_of_the_far_future_is_copied_to_existing_runs_only(spark):
    fact = spark.createDataFrame([(dt.datetime(9999, 12, 30), dt.date(2025, 3, 1))], "trans_date timestamp_ntz, batch_date date")
    days = spark.createDataFrame([(dt.date(2025, 3, d),) for d in (1, 2, 4)], "batch_date date")
    rows = fact_rows_for_all_runs(fact, days)
    assert sorted(r["run"].day for r in rows.select(F.col("run")).collect()) == [1, 2, 4]


def test_day_of_a_file_is_parsed_once_per_name(spark):
    from cardlake.functions.columns import batch_days, tag_to_date

    names = {"a_29022024.csv": "2024-02-29", "a_31022025.csv": None, "a_1 032025.csv": None, "a_1T032025.csv": None, "01032025.csv": None,
             "_02032025.x1": "2025-03-02", "_02032025.": None, "_02032025.c~": None, "a_02032025.csv.tmp": None, "": None}
    feed = spark.createDataFrame([(n,) for n in names] * 3, "file_name string")
    assert {r[0]: r[1] and r[1].isoformat() for r in feed.select("file_name", tag_to_date("file_name")).collect()} == names
    days = batch_days(feed)
    assert sorted(r[0].isoformat() for r in days.collect()) == ["2024-02-29", "2025-03-02"]
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert "substring" not in plan[plan.index("Aggregate [file_name"):]  # nothing is parsed below the list of names
