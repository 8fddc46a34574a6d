"""Laws the jobs must obey on the test tables: incremental steps equal the
one-pass builds, reruns and restarts change nothing, traversals equal a
brute-force search, estimates stay within their error bounds."""

import datetime as dt
import math
import shutil
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck_rows, norm, rows_equal
from dimforge.plans import actors, daily, games, graph, players, web

SCALES = ["sf0.01", "odd"]


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_player_step_equals_dimension(spark, scale, tmp_path):
    d = data_dir(scale)
    step = players.player_cumulative_season_step(spark, d, 2022, root=str(tmp_path))
    full = players.build_player_dimension(players._seasons(spark, d)).where("current_season = 2022")
    assert _rows(step, players.STATIC) == _rows(full, players.STATIC)
    first = _rows(step)
    again = players.player_cumulative_season_step(spark, d, 2022, root=str(tmp_path))
    assert _rows(again) == first


@pytest.mark.parametrize("scale", SCALES)
def test_actor_step_equals_dimension(spark, scale, tmp_path):
    d = data_dir(scale)
    step = actors.actor_cumulative_year_step(spark, d, 2021, root=str(tmp_path))
    full = actors.build_actor_dimension(actors._credits(spark, d)).where("current_year = 2021")
    assert _rows(step, ["actor"]) == _rows(full, ["actor"])
    first = _rows(step)
    assert _rows(actors.actor_cumulative_year_step(spark, d, 2021, root=str(tmp_path))) == first


@pytest.mark.parametrize("scale", SCALES)
def test_datelist_steps_equal_backfill_and_rerun(spark, scale, tmp_path):
    d = data_dir(scale)
    day = dt.date(2023, 1, 10)
    back = web.users_cumulated_backfill(spark, d, root=str(tmp_path / "b")).where(F.col("date") == day)
    expected = _rows(back)
    assert _rows(web.users_cumulated_step(spark, d, day, root=str(tmp_path / "s"))) == expected
    assert _rows(web.users_cumulated_step(spark, d, day, root=str(tmp_path / "s"))) == expected


def test_array_metrics_step_skip_and_rerun(spark, tmp_path):
    d = data_dir("sf0.01")
    root = str(tmp_path)
    for day in (5, 7, 6, 7):
        out = web.array_metrics_step(spark, d, dt.date(2023, 1, day), root=root)
    expected = web.build_metric_arrays(spark, d, dt.date(2023, 1, 7))
    assert _rows(out) == _rows(expected)


def test_rolling_merge_resumes_after_a_stop(spark, tmp_path):
    d = data_dir("sf0.01")
    players.player_scd2_rolling_merge(spark, d, last=2010, root=str(tmp_path))
    resumed = players.player_scd2_rolling_merge(spark, d, root=str(tmp_path))
    ok, a, b = rows_equal(resumed.collect(), duck_rows(players.PLAYER_SCD2_ROLLING_MERGE_SQL, d))
    assert ok, (list(a)[:3], list(b)[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_scd2_expand_inverts_build(spark, scale):
    d = data_dir(scale)
    expanded = actors.actor_scd2_expand(spark, d)
    dim = (actors.build_actor_dimension(actors._credits(spark, d)).where("current_year <= 2020")
           .select("actorid", F.col("current_year").alias("year"), "actor", "quality_class", "is_active"))
    assert _rows(expanded) == _rows(dim)


@pytest.mark.parametrize("scale", SCALES)
def test_bitmap_counts_active_days(spark, scale):
    d = data_dir(scale)
    bits = web.user_activity_bits(spark, d)
    assert bits.where((F.col("datelist_int") < 0) | (F.col("datelist_int") >= 2 ** 32)).count() == 0
    snap = web.datelist_snapshot(web._user_lists(spark, d), web.USER, web.MONTH_END, "dates_active")
    joined = bits.join(snap, "user_id").where(F.col("active_days") != F.size("dates_active"))
    assert joined.count() == 0


def _shares_team_sets(spark, d):
    rows = spark.read.parquet(f"{d}/game_details.parquet").select("game_id", "team_id", "player_id") \
        .distinct().collect()
    groups = defaultdict(set)
    for r in rows:
        groups[(r.game_id, r.team_id)].add(r.player_id)
    return groups


@pytest.mark.parametrize("scale", SCALES)
def test_components_equal_union_find(spark, scale):
    d = data_dir(scale)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in _shares_team_sets(spark, d).values():
        members = sorted(members)
        for m in members:
            parent.setdefault(m, m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    got = {r.player_id: (r.component_id, r.component_size) for r in graph.teammate_components(spark, d).collect()}
    assert got == {p: (c, size[c]) for p, c in comp.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_distances_equal_breadth_first_search(spark, scale):
    d = data_dir(scale)
    adj = defaultdict(set)
    for members in _shares_team_sets(spark, d).values():
        for m in members:
            adj[m] |= members - {m}
    source = min(adj)
    dist = {source: 0}
    todo = deque([source])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    got = {r.player_id: r.distance for r in graph.teammate_distance_from_player(spark, d).collect()}
    assert got == dist


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_counts_within_five_percent(spark, scale):
    d = data_dir(scale)
    exact = {r.day: r.users for r in web.daily_active_users(spark, d).collect()}
    approx = {r.day: r.users for r in web.approx_daily_distinct_users(spark, d).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    per_team = games.approx_distinct_players_per_team(spark, d)
    exact_team = (games._box(spark, d).join(games.unique_games(spark, d, ["game_id", "season"]), "game_id")
                  .groupBy("season", "team_id").agg(F.count_distinct("player_id").alias("e")))
    j = per_team.join(exact_team, ["season", "team_id"], "full")
    assert j.where(F.col("players").isNull() | F.col("e").isNull()
                   | (F.abs(F.col("players") - F.col("e")) > 0.05 * F.col("e"))).count() == 0
    browsers = web.approx_monthly_users_by_browser(spark, d)
    exact_b = web.browser_days(spark, d).groupBy("browser_type").agg(F.count_distinct("user_id").alias("e"))
    jb = browsers.join(exact_b, "browser_type", "full")
    assert jb.where(F.col("users").isNull() | F.col("e").isNull()
                    | (F.abs(F.col("users") - F.col("e")) > 0.05 * F.col("e"))).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_percentiles_within_rank_error(spark, scale):
    d = data_dir(scale)
    rows = (spark.read.parquet(f"{d}/player_seasons.parquet")
            .select("player_name", "season", "gp", "pts", "reb", "ast").distinct()
            .where("pts IS NOT NULL").collect())
    by_season = defaultdict(list)
    for r in rows:
        by_season[r.season].append(r.pts)
    for r in players.approx_median_points_by_season(spark, d).collect():
        values = sorted(by_season[r.season])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_daily_refresh_runs_twice_with_valid_keys(spark, tmp_path):
    d = data_dir("sf0.01")
    first = daily.daily_events_refresh(spark, d, root=str(tmp_path)).collect()
    again = daily.daily_events_refresh(spark, d, root=str(tmp_path)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert all(r.repeated_keys == 0 for r in first)
    users = spark.read.parquet(f"{tmp_path}/users_cumulated").where("date = DATE'2023-01-10'")
    ok, a, b = rows_equal(users.select("user_id", "dates_active", "date").collect(),
                          duck_rows(web.USERS_CUMULATED_STEP_SQL, d))
    assert ok, (list(a)[:3], list(b)[:3])
    devices = spark.read.parquet(f"{tmp_path}/user_devices_cumulated").where("date = DATE'2023-01-10'")
    ok, a, b = rows_equal(devices.select("user_id", "browser_type", "device_activity_datelist", "date").collect(),
                          duck_rows(web.USER_DEVICES_CUMULATED_STEP_SQL, d))
    assert ok, (list(a)[:3], list(b)[:3])


def test_fact_season_load_replaces_only_its_season(spark, tmp_path):
    d = data_dir("sf0.01")
    root = str(tmp_path)
    games.fct_game_details_season_load(spark, d, 2021, root=root)
    s22 = _rows(games.fct_game_details_season_load(spark, d, 2022, root=root))
    again = games.fct_game_details_season_load(spark, d, 2022, root=root)
    assert s22 == _rows(again)
    table = spark.read.parquet(f"{root}/fct_game_details")
    assert sorted(r[0] for r in table.select("dim_season").distinct().collect()) == [2021, 2022]


def test_every_plays_in_endpoint_is_a_vertex_or_reported(spark, tmp_path):
    d = data_dir("sf0.01")
    root = str(tmp_path)
    graph.graph_plays_in_edges(spark, d, root=root)
    dangling = spark.read.parquet(f"{root}/dangling_endpoints")
    assert dangling.where("type <> 'game'").count() == 0
    missing_games = (spark.read.parquet(f"{d}/game_details.parquet").select("game_id").distinct()
                     .join(spark.read.parquet(f"{d}/games.parquet").select("game_id"), "game_id", "left_anti"))
    assert dangling.count() == missing_games.count()


def test_merge_keeps_history_parts_and_rewrites_only_open_versions(spark, tmp_path):
    from dimforge.sources.storage import current_version
    d = data_dir("sf0.01")
    root = str(tmp_path)
    players.player_scd2_rolling_merge(spark, d, last=2010, root=root)
    before = current_version(spark, f"{root}/players_scd")
    players.player_scd2_rolling_merge(spark, d, last=2011, root=root)
    after = current_version(spark, f"{root}/players_scd")
    history_before = [p["path"] for p in before["parts"] if p["kind"] == "history"]
    history_after = [p["path"] for p in after["parts"] if p["kind"] == "history"]
    assert after["period"] == 2011 and before["period"] == 2010
    assert history_after[:len(history_before)] == history_before
    open_after = [p for p in after["parts"] if p["kind"] == "open"]
    assert len(open_after) == 1 and open_after[0]["path"] not in [p["path"] for p in before["parts"]]


def _land(rows, folder, name):
    """Add ``rows`` to a table stored as a folder of files."""
    rows.coalesce(1).write.mode("append").parquet(str(folder / name))


def test_merges_and_empty_periods_can_be_repeated(spark, tmp_path):
    d = data_dir("sf0.01")
    for job in (players.player_scd2_merge, actors.actor_scd2_merge):
        root = str(tmp_path / job.__name__)
        assert _rows(job(spark, d, root=root)) == _rows(job(spark, d, root=root))
    for _ in range(2):
        assert games.fct_game_details_season_load(spark, d, 1950, root=str(tmp_path / "fact")).count() == 0
        report = daily.daily_events_refresh(spark, d, dt.date(2024, 5, 1), root=str(tmp_path / "daily")).collect()
        assert {r["table_name"]: r["rows"] for r in report}["web_events"] == 0


def test_a_damaged_version_log_is_an_error_and_not_a_missing_table(spark, tmp_path):
    from dimforge.sources.storage import commit_version, current_version
    table = str(tmp_path / "table")
    commit_version(spark, table, spark.range(3))
    for file in (tmp_path / "table" / "_versions").glob("*.parquet"):
        file.write_bytes(b"damaged on purpose by this test")
    with pytest.raises(Exception, match="(?i)parquet|file"):
        current_version(spark, table)


def test_long_chains_form_one_component(spark):
    from dimforge.operators.graph import connected_components
    chain = spark.range(250).selectExpr("id as g", "explode(array(id, id + 1)) as m")
    got = connected_components(chain, "m", ["g"])
    assert got.count() == 251 and got.where("component_id <> 0").count() == 0


def test_one_day_of_hits_is_filtered_by_the_file_scan(spark):
    text = web.user_days(spark, data_dir("sf0.01"), web.STEP_DAY, web.STEP_DAY)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(event_time,2023-01-10)" in text and "LessThan(event_time,2023-01-11)" in text
