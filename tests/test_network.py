"""Strength and triangles against direct solutions on made-up networks."""

import random
from itertools import combinations

import numpy as np
import pytest

from compare import data_dir
from dimforge.operators.network import triangle_counts
from dimforge.plans import games, graph
from dimforge.plans.common import raw
from dimforge.sources.tables import GAMES


def direct_strength(results):
    """The linear equations of each season, solved in one go."""
    out = {}
    for season in {s for s, _, _ in results}:
        played = [(w, l) for s, w, l in results if s == season]
        teams = sorted({t for pair in played for t in pair})
        at, n = {t: i for i, t in enumerate(teams)}, len(teams)
        losses = np.zeros(n)
        passed = np.zeros((n, n))
        for w, l in played:
            losses[at[l]] += 1
            passed[at[w], at[l]] += 1
        passed = np.where(losses > 0, passed / np.maximum(losses, 1), 1 / n)
        for team, strength in zip(teams, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))):
            out[season, team] = (sum(w == team for w, _ in played), strength)
    return out


def check_strength(spark, folder):
    rows = {(r.game_id, r.season, *((r.home_team_id, r.visitor_team_id) if r.home_team_wins == 1 else (r.visitor_team_id, r.home_team_id)))
            for r in raw(spark, folder, "games").where("home_team_wins IS NOT NULL").collect()}
    expected = direct_strength([r[1:] for r in rows])
    got = {(r.season, r.team_id): (r.wins, r.strength) for r in games.team_strength_by_season(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, (wins, strength) in got.items():
        assert wins == expected[key][0] and abs(strength / expected[key][1] - 1) < 1e-4, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strength_is_within_a_ten_thousandth(spark, scale):
    check_strength(spark, data_dir(scale))


def test_strength_with_a_long_chain_and_unbeaten_teams(spark, tmp_path):
    blank = dict.fromkeys(GAMES.names)
    chain = [(i, 2020, i + 1, i, 1) for i in range(40)] + [(100, 2020, 99, 98, 1), (101, 2021, 1, 2, 0), (102, 2021, 1, 2, None)]
    rows = [{**blank, "game_id": g, "season": s, "home_team_id": h, "visitor_team_id": v, "home_team_wins": w} for g, s, h, v, w in chain]
    spark.createDataFrame(rows + rows[:5], GAMES).write.parquet(f"{tmp_path}/games.parquet")
    check_strength(spark, str(tmp_path))


def test_triangles_equal_brute_force(spark):
    rnd = random.Random(2)
    edges = {tuple(sorted(rnd.sample(range(30), 2))) for _ in range(120)} | {(i, 50) for i in range(30)}     # 50 is a hub
    near = {n: {a + b - n for a, b in edges if n in (a, b)} for edge in edges for n in edge}
    expected = {(n, len(other), sum(tuple(sorted(p)) in edges for p in combinations(other, 2))) for n, other in near.items()}
    df = spark.createDataFrame(sorted(edges), "a long, b long")
    assert {tuple(r) for r in triangle_counts(df, "a", "b", "node").collect()} == expected


def test_graph_refresh_leaves_one_copy_and_empties_kinds(spark, tmp_path):
    root, folder = str(tmp_path / "graph"), data_dir("sf0.001")
    first = sorted(map(tuple, graph.property_graph_refresh(spark, folder, root).collect()))
    assert sorted(map(tuple, graph.property_graph_refresh(spark, folder, root).collect())) == first
    for table in ("games", "teams", "game_details"):
        df = raw(spark, folder, table)
        (df.limit(0) if table == "teams" else df).write.parquet(f"{tmp_path}/{table}.parquet")
    report = {(r.table_name, r.kind): r for r in graph.property_graph_refresh(spark, str(tmp_path), root).collect()}
    assert report["vertices", "team"].row_count == 0
    assert report["edges", "plays_on"].dangling_edges == report["edges", "plays_on"].row_count > 0
