"""Drift and sensor faults against plain SQL, and on small made-up rows."""

from datetime import datetime, timedelta

import pytest

from frothguard.plans import monitoring
from frothguard.plans.sqltext import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck_views


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_equals_plain_sql(spark, scale):
    folder = data_dir(scale)
    expected = duck_views(folder).sql(reference_sql("monthly_drift"))
    assert_same_rows(monitoring.monthly_drift(spark, folder), expected, ["column", "period_start"])


def test_runs_of_marked_hours(spark):
    start = datetime(2026, 1, 1)
    # made-up hours of one sensor; hours 5 to 8 are not in the table
    values = {0: (4, 4), 1: (4, 4), 2: None, 3: (4, 4), 4: (4, 4), 9: (4, 4), 10: (5, 5), 11: (5, 5), 12: (5, 6), 13: None, 14: None}
    rows = [("k", start + timedelta(hours=h), "s", *((None,) * 3 if v is None else (sum(v) / 2, *map(float, v)))) for h, v in values.items()]
    hours = spark.createDataFrame(rows, "circuit_id string, date timestamp, signal string, mean double, low double, high double")
    got = sorted((r.kind, r.start_date.hour, r.end_date.hour, r.hours, r.value) for r in monitoring.fault_episodes(hours).collect())
    assert got == [("silent", 2, 2, 1, None), ("silent", 13, 14, 2, None), ("stuck", 3, 9, 3, 4.0)]


def test_later_months_leave_earlier_rows_alone(spark, tmp_path):
    rows = [(datetime(2026, month, day), float(day * month), None) for month in (1, 2, 4) for day in (1, 2, 3, 3)]
    hours = spark.createDataFrame(rows, "date timestamp, a double, b double")
    everything = {(r.column, r.period_start.month): r for r in monitoring.drift(hours, ["a", "b"], str(tmp_path / "all")).collect()}
    until_march = monitoring.drift(hours.where("date < '2026-03-01'"), ["a", "b"], str(tmp_path / "part")).collect()
    assert len(everything) == 4 and len(until_march) == 2
    assert all(everything[r.column, r.period_start.month] == r for r in until_march)
    moved, empty = everything["a", 2], everything["b", 2]
    assert (moved.earlier_median, moved.median, moved.distance) == (2.5, 5.0, 0.75)
    assert (empty["count"], empty.missing_rate, empty.median, empty.distance) == (0, 1.0, None, None)
    assert monitoring.drift(hours.where("date < '2026-02-01'"), ["a"], str(tmp_path / "one")).count() == 0
