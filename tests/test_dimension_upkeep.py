"""Upkeep of the dimension tables: a yearly refresh that is stopped between its
tables, and corrections of the player history by late seasons."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir, norm
from dimforge.plans import actors, players, yearly
from dimforge.plans.common import raw
from dimforge.plans.scd_tables import read_scd
from dimforge.sources.storage import current_version


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def tables(spark, root):
    return [rows(spark.read.parquet(f"{root}/{t}")) for t in ("players", "actors")] + [
        rows(read_scd(spark, current_version(spark, f"{root}/{t}"))) for t in ("players_scd", "actors_history_scd")]


def test_refresh_stopped_after_any_table_ends_alike(spark, tmp_path, monkeypatch):
    folder, steps = data_dir("sf0.001"), [(players, "player_scd2_merge"), (actors, "actor_cumulative_year_step"),
                                          (actors, "actor_scd2_merge"), (yearly, "check_tables")]
    expected = rows(yearly.yearly_dimension_refresh(spark, folder, root=str(tmp_path / "whole")))
    whole = tables(spark, tmp_path / "whole")

    def stop(*args):
        raise InterruptedError

    root = str(tmp_path / "stopped")
    for module, name in steps:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, name, stop)
            yearly.yearly_dimension_refresh(spark, folder, root=root)
    assert rows(yearly.yearly_dimension_refresh(spark, folder, root=root)) == expected
    assert tables(spark, root) == whole


def test_refresh_refuses_an_unknown_label(spark, tmp_path):
    df = spark.createDataFrame([("a", "good"), ("b", "odd"), ("b", "bad")], "k string, c string")
    with pytest.raises(yearly.InvalidTable, match="1 bad by key; t: 1 bad by label"):
        yearly.check_tables({"t": (df, ["k"], "c")}, str(tmp_path / "checks"))


@pytest.mark.parametrize("scale,season", [("sf0.01", 2015), ("odd", 2015), ("sf0.001", 2010)])
def test_late_season_gives_the_rebuilt_history(spark, tmp_path, scale, season):
    everything, root = raw(spark, data_dir(scale), "player_seasons"), str(tmp_path)
    late = everything.where(F.col("season") == season)
    before = rows(players.write_player_history(spark, everything.where(F.col("season") != season), 2022, root))
    changes = rows(players.correct_player_history(spark, everything, late, root))
    after = rows(read_scd(spark, current_version(spark, f"{root}/players_scd"), "current_season").select(*players.SCD_COLUMNS))
    assert after == rows(players.player_scd2_build(spark, data_dir(scale), 2022, str(tmp_path / "rebuilt")))
    version = lambda r: (r[0], *r[2:])
    assert {version(r) for r in changes if r[1] == "added"} == {r[:5] for r in after} - {r[:5] for r in before}
    assert {version(r) for r in changes if r[1] == "removed"} == {r[:5] for r in before} - {r[:5] for r in after}
    assert changes and rows(players.correct_player_history(spark, everything, late, root)) == []


def test_files_without_late_players_stay(spark, tmp_path):
    everything, root = raw(spark, data_dir("sf0.01"), "player_seasons"), str(tmp_path)

    def files():
        return {os.path.basename(f) for f in read_scd(spark, current_version(spark, f"{root}/players_scd")).inputFiles()}

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")     # several small files
    try:
        players.write_player_history(spark, everything, 2022, root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    before = files()
    players.correct_player_history(spark, everything, everything.orderBy("player_name").limit(1), root)
    assert len(before) > 4 and 1 <= len(before - files()) <= 2
