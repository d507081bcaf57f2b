"""Plan checks: scalar feature jobs stay in the JVM and never funnel rows into one partition,
and scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from panelcast.plans import covariates, lookup, readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [readings.calendar_features, readings.event_features, readings.posted_wait_minutes,
                                 covariates.feature_table, lookup.horizon_lookup, covariates.weather_bands])
def test_no_python_and_no_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(readings.ride_day_slice(spark, sf001))
    assert "status_note" not in plan and "posted_wait" not in plan
