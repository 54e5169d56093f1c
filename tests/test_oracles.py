"""Every job with a SQL statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from compare import diff
from eventsignals.jobs import check_jobs, feed_jobs, landing_jobs, warehouse_jobs
from eventsignals.oracles import oracle_queries

ORDERED = {"spike_report", "top_events_report", "top_actors_report"}


def job(name: str):
    for module in (feed_jobs, landing_jobs, warehouse_jobs, check_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_equals_sql(spark, data_dir, snapshot, name):
    folder = f"{data_dir}/{snapshot}"
    found = diff(job(name)(spark, folder), folder, oracle_queries()[name],
                 ordered=name in ORDERED)
    assert found is None, found
