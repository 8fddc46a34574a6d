"""Visits, acquisition, sign-ups and reach on hits made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from dimforge.plans import audience, web
from dimforge.sources.tables import DEVICES, WEB_EVENTS


@pytest.fixture
def hits_folder(spark, tmp_path):
    """Writes hits (user, time, url, referrer, host, device) and devices."""
    def write(hits, devices=((1, "Chrome"),)):
        rows = [(url, referrer, None if user is None else Decimal(user), Decimal(device), host, time)
                for user, time, url, referrer, host, device in hits]
        spark.createDataFrame(rows, WEB_EVENTS).write.mode("overwrite").parquet(f"{tmp_path}/web_events.parquet")
        spark.createDataFrame([(Decimal(d), b, 1, 0, 0, "Phone", None, "OS", None) for d, b in devices], DEVICES) \
            .write.mode("overwrite").parquet(f"{tmp_path}/devices.parquet")
        return str(tmp_path)
    return write


def hit(user, time, url="/", referrer=None, host="a.example", device=1):
    return user, f"2023-01-{time}", url, referrer, host, device


def test_visits_end_after_more_than_the_pause_and_run_past_midnight(spark, hits_folder):
    folder = hits_folder([
        hit(1, "01 23:45:00", "/b?q=1"), hit(1, "01 23:45:00", "/a"), hit(1, "02 00:15:00", "/a"),   # exactly 30 minutes
        hit(1, "02 00:45:00.000001", "/a"), hit(2, "02 00:46:00"), hit(1, "02 00:46:00", "/a", host="b.example"),
        hit(None, "02 00:46:00"), hit(3, "02 25:00:00")])
    got = sorted((int(r.user_id), r.session_start.isoformat(), r.session_end.isoformat(), r.hits, r.pages, r.landing_path)
                 for r in audience.user_sessions(spark, folder).withColumns(
                     {c: F.col(c).cast("timestamp_ntz") for c in ("session_start", "session_end")}).collect())
    assert got == [(1, "2023-01-01T23:45:00", "2023-01-02T00:15:00", 3, 2, "/a"),
                   (1, "2023-01-02T00:45:00.000001", "2023-01-02T00:46:00", 2, 2, "/a"),
                   (2, "2023-01-02T00:46:00", "2023-01-02T00:46:00", 1, 1, "/")]


def test_a_busy_user_reaches_the_window_as_one_row_per_slot(spark, hits_folder):
    folder = hits_folder([hit(1, f"05 {h:02}:{m:02}:{s:02}") for h in range(3) for m in range(60) for s in range(0, 60, 20)])
    row = audience.user_sessions(spark, folder).collect()
    assert [(r.hits, r.pages) for r in row] == [(540, 1)]
    plan = audience.user_sessions(spark, folder)._jdf.queryExecution().executedPlan().toString()
    window = plan[plan.index("Window"):]
    assert "partial_min" in window and "partial_max" in window


def test_first_touch_ignores_the_order_of_arrival(spark, hits_folder):
    hits = [hit(1, "03 10:00:00", referrer="https://late.example/x"), hit(1, "01 10:00:00", referrer="https://b.example:8080?x"),
            hit(1, "01 10:00:00", referrer="https://c.example#x"), hit(2, "01 10:00:00"), hit(3, "02 10:00:00", referrer="app")]
    expected = {("b.example:8080", 1, 1, 1.0), ("direct", 1, 0, 0.0), ("app", 1, 0, 0.0)}
    for order in (hits, hits[::-1] + hits):
        assert set(map(tuple, audience.user_acquisition_by_referrer(spark, hits_folder(order)).collect())) == expected


def test_december_hits_count_in_windows_of_january(spark, hits_folder):
    folder = hits_folder([(1, "2022-12-30 10:00:00", "/", None, "a.example", 1), hit(2, "01 10:00:00")])
    counts = {r.day.day: (r.dau, r.wau, r.mau) for r in web.dau_wau_mau(spark, folder).collect()}
    assert counts[1] == (1, 2, 2) and counts[6] == (0, 1, 2) and counts[29] == (0, 0, 1)
    reach = {(r.browser_type, r.day.day): r[2:] for r in audience.user_reach_from_daily_sketches(spark, folder).collect()}
    assert reach["Chrome", 1] == (2, 1) and reach["(overall)", 6] == (1, 1) and reach["Chrome", 31] == (0, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_is_within_five_percent(spark, scale):
    got = {(r.browser_type, r.day): (r.users_7_days, r.users_to_date)
           for r in audience.user_reach_from_daily_sketches(spark, data_dir(scale)).collect()}
    active = {}
    for user, browser, day in web.browser_days(spark, data_dir(scale)).collect():
        for name in (browser, "(overall)"):
            active.setdefault(name, []).append((user, day))
    days = [dt.date(2023, 1, d) for d in range(1, 32)]
    month = {b for b, rows in active.items() if any(d.month == 1 and d.year == 2023 for _, d in rows)} | {"(overall)"}
    assert set(got) == {(b, d) for b in month for d in days}
    for (browser, day), found in got.items():
        rows = active.get(browser, [])
        exact = (len({u for u, d in rows if 0 <= (day - d).days < 7}), len({u for u, d in rows if days[0] <= d <= day}))
        assert all(abs(f - e) <= 0.05 * e for f, e in zip(found, exact)), (browser, day, found, exact)


def test_a_rerun_of_a_day_replaces_only_its_sketches(spark, hits_folder, tmp_path):
    folder, root = hits_folder([hit(1, "01 10:00:00"), hit(2, "02 10:00:00")]), str(tmp_path / "out")
    audience.store_user_sketches(spark, folder, dt.date(2023, 1, 1), dt.date(2023, 1, 2), root)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "out/user_sketches/day=2023-01-01").glob("*.parquet")}
    audience.store_user_sketches(spark, folder, dt.date(2023, 1, 2), dt.date(2023, 1, 2), root)
    assert files and files == {f: f.stat().st_mtime_ns for f in (tmp_path / "out/user_sketches/day=2023-01-01").glob("*.parquet")}
    assert spark.read.parquet(f"{root}/user_sketches").count() == 2
