"""The alert stream's own rows."""

import datetime as dt

from cardlake.streaming.alerts import day_markers


def test_day_markers_need_no_python_worker(spark):
    days = [dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    markers = day_markers(spark, days)
    assert "ExistingRDD" not in markers._jdf.queryExecution().toString()
    assert [r["alert_day"] for r in markers.collect()] == days
