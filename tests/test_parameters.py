"""Job parameters: one country, other top-n cuts, oldest-first fetch plans, several newest files."""

from __future__ import annotations

from eventsignals.jobs import landing_jobs, warehouse_jobs
from eventsignals.jobs._common import build
from eventsignals.plans import inventory, manifest


def test_country_filters_and_cuts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    everything = warehouse_jobs.spike_report(spark, folder).collect()
    one = warehouse_jobs.spike_report(spark, folder, country="Indonesia").collect()
    assert one == [r for r in everything if r.country_name == "Indonesia"]
    assert warehouse_jobs.spike_report(spark, folder, country="indonesia").count() == 0

    top3 = warehouse_jobs.top_events_report(spark, folder, n=3).collect()
    assert top3 and all(r.country_event_rank <= 3 for r in top3)
    per_country = {}
    for r in top3:
        per_country.setdefault(r.country_name, []).append(r.country_event_rank)
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in per_country.values())

    board = warehouse_jobs.actor_leaderboard(spark, folder, country="Vietnam").collect()
    assert board and all(r.country_name == "Vietnam" and r.country_actor_rank <= 10 for r in board)
    assert all(r.label == f"Vietnam | {r.actor_label}" for r in board)

    trend = warehouse_jobs.weekly_trend_series(spark, folder, country="Thailand").collect()
    assert trend and {r.country_name for r in trend} == {"Thailand"}


def test_fetch_plan_oldest_first_and_newest_files(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    b = build(spark, folder)
    rows = [r for r in b.manifest.collect() if r.needs_download]
    rows.sort(key=lambda r: (r.file_datetime_utc, r.filename, r.file_url))
    oldest = manifest.plan_fetch(b.manifest, limit=2, order="oldest").collect()
    assert [(r.filename, r.file_url) for r in oldest] == [(r.filename, r.file_url) for r in rows[:2]]

    listed = inventory.parse_listing(b.snapshot.feed_listing, min_tokens=3).collect()
    newest = {}
    for r in listed:
        newest.setdefault(r.filename, []).append(r)
    order = sorted(newest, key=lambda f: (-max(x.file_datetime_utc for x in newest[f]).timestamp(), f))
    got = inventory.latest_files(b.snapshot.feed_listing, n=3).collect()
    assert [r.filename for r in got] == order[:3]
    assert all(r.file_url == min(x.file_url for x in newest[r.filename]) for r in got)
    assert landing_jobs.latest_files(spark, folder).count() == 1
