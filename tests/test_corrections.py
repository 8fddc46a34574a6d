"""Corrected activity tables equal those built from the right hits at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir, norm
from dimforge.plans import corrections, web
from dimforge.plans.common import raw

BUILDS = {"users_cumulated": web.users_cumulated_backfill, "user_devices_cumulated": web.user_devices_cumulated_backfill,
          "array_metrics": web.array_metrics_backfill}
DAY = dt.date(2023, 1, 12)


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def copy_without(spark, folder, target, condition):
    raw(spark, folder, "web_events").where(condition).write.parquet(f"{target}/web_events.parquet")
    raw(spark, folder, "devices").write.parquet(f"{target}/devices.parquet")
    return str(target)


def keyed(df, partition):
    value = next(c for c in df.columns if "active" in c or "datelist" in c or c == "metric_array")
    return {(norm(r[partition]), *(norm(r[c]) for c in sorted(df.columns) if c not in (partition, value))): norm(r[value])
            for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_day_that_arrives_late(spark, tmp_path, scale):
    folder, root = data_dir(scale), str(tmp_path / "out")
    before = copy_without(spark, folder, tmp_path / "before", ~F.coalesce(F.col("event_time").startswith(str(DAY)), F.lit(False)))
    expected = set()
    for name, build in BUILDS.items():
        part = "month_start" if name == "array_metrics" else "date"
        old = keyed(build(spark, before, root=root), part)
        new = keyed(build(spark, folder, root=str(tmp_path / "whole")), part)
        for p in {k[0] for k in new}:
            added = sum(k[0] == p and k not in old for k in new)
            changed = sum(k[0] == p and k in old and old[k] != new[k] for k in new)
            if added or changed:
                expected.add((name, p, added, changed))
    untouched = {f: f.stat().st_mtime_ns for f in (tmp_path / "out/users_cumulated/date=2023-01-11").glob("*.parquet")}
    got = corrections.repair_day(spark, folder, DAY, root).collect()
    assert expected and {tuple(norm(x) for x in r) for r in got} == expected
    for name in BUILDS:
        assert rows(spark.read.parquet(f"{root}/{name}")) == rows(spark.read.parquet(f"{tmp_path}/whole/{name}")), name
    assert all(f.stat().st_mtime_ns == t for f, t in untouched.items())
    assert corrections.repair_day(spark, folder, DAY, root).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_crawlers_leave_no_trace(spark, tmp_path, scale):
    folder, root = data_dir(scale), str(tmp_path / "out")
    report = {r.table_name: tuple(r[1:]) for r in corrections.crawler_traffic_removal(spark, folder, root).collect()}
    bots = [r[0] for r in raw(spark, folder, "devices").where(F.col("browser_type").isin("Googlebot", "bingbot")).select("device_id").collect()]
    rest = copy_without(spark, folder, tmp_path / "rest", F.col("device_id").isNull() | ~F.col("device_id").isin(*bots))
    for name, build in {**BUILDS, "web_events": web.web_events_load}.items():
        whole = build(spark, folder, root=str(tmp_path / "whole"))
        before = whole.count()
        expected = rows(build(spark, rest, root=str(tmp_path / "clean")))
        assert rows(spark.read.parquet(f"{root}/{name}")) == expected, name
        assert report[name][:2] == (before, len(expected)), name
    again = {r.table_name: tuple(r[1:]) for r in corrections.remove_crawlers(spark, folder, root).collect()}
    assert again == {name: (after, after, 0) for name, (_, after, _) in report.items()}


def test_hits_are_written_in_spans_of_time(spark, tmp_path):
    hits = spark.range(0, 4000, 1, 1).selectExpr(     # made-up hits, 1,000 a day
        "concat('/', id % 7) url", "string(null) referrer", "cast(id % 50 as decimal(20,0)) user_id",
        "cast(id % 9 as decimal(20,0)) device_id", "'example.com' host", "string(timestamp_ntz'2023-01-01' + make_dt_interval(0, 0, 0, id * 86.4)) event_time")
    hits.write.parquet(f"{tmp_path}/web_events.parquet")
    loaded = web.web_events_load(spark, str(tmp_path), root=str(tmp_path / "out")).coalesce(1)
    web.write_hits(loaded, 4000, str(tmp_path / "again"), rows_per_task=200)
    written = spark.read.parquet(str(tmp_path / "again"))
    files = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert max(files) < 500 and len(files) <= 20 + 4
    assert rows(written) == rows(loaded) and len(rows(loaded)) == 4000
