"""The last month of the history is today's report; one month can be run again alone."""

from __future__ import annotations

import datetime as dt

import pytest

from curated_lake.plans import report_history
from curated_lake.plans.common import delivered, raw
from curated_lake.plans.deliveries import refresh_reports_with_deliveries


def as_dict(df) -> dict:
    return {(r["report"], r["label"]): r["value"] for r in df.collect()}


def test_last_month_equals_the_refreshed_reports(spark, small_dir):
    history = report_history.backfill_report_history(spark, small_dir)
    months = sorted(r[0] for r in history.select("month").distinct().collect())
    assert months == [dt.date(2026, m, 1) for m in range(1, 7)]
    last = as_dict(history.where(history["month"] == months[-1]))
    assert last == pytest.approx(as_dict(refresh_reports_with_deliveries(spark, small_dir)), nan_ok=True)


def test_a_month_is_replaced_alone(spark, small_dir, tmp_path):
    basics, ratings = raw(spark, small_dir, "title_basics"), delivered(spark, small_dir, "title_ratings")
    deliveries, path = delivered(spark, small_dir, "rating_deliveries"), f"{tmp_path}/history"
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    for month in (january, february):
        report_history.write_month(basics, ratings, deliveries, month, path)
    before = as_dict(report_history.read_history(spark, path).where(f"month = '{january}'"))
    report_history.write_month(basics.limit(0), ratings, deliveries, february, path)
    after = report_history.read_history(spark, path)
    assert as_dict(after.where(f"month = '{january}'")) == pytest.approx(before, nan_ok=True)
    assert after.where(f"month = '{february}' and report != 'runtime_profile'").count() == 0
