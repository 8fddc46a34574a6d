"""Physical-plan shape of the jobs: no Cartesian products, nested-loop joins
or Python UDFs; aggregation is partial before each shuffle; top-k is trimmed
per task before its exchange; scans read only the columns used."""

import contextlib
import io

import pytest

from compare import data_dir
from dimforge.plans import actors, games, graph, players, web
from dimforge.plans.common import in_even_tasks


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


BUILDERS = {
    "player_dimension": lambda s, d: players.build_player_dimension(players._seasons(s, d)),
    "actor_dimension": lambda s, d: actors.build_actor_dimension(actors._credits(s, d)),
    "fact": lambda s, d: games._fact(s, d),
    "browser_days": web.browser_days,
    "top_single_game_scores": games.top_single_game_scores,
    "season_scoring_leaders": players.season_scoring_leaders,
    "actor_top_films_by_votes": actors.actor_top_films_by_votes,
    "dau_wau_mau": web.dau_wau_mau,
    "user_growth_accounting": web.user_growth_accounting,
    "user_activity_bits": web.user_activity_bits,
    "url_hits_by_day": web.url_hits_by_day,
    "player_vertices": graph.player_vertices,
    "pair_edges": graph.player_pair_edges,
    "opposing_position_pairs": graph.opposing_position_pairs,
    "actor_costar_pairs": actors.actor_costar_pairs,
    "team_longest_win_streak": games.team_longest_win_streak,
    "player_longest_20_point_streak": games.player_longest_20_point_streak,
    "box_score_reconciliation": games.box_score_reconciliation,
    "actor_credits_with_quality_asof": actors.actor_credits_with_quality_asof,
    "player_scd2_change_labels": players.player_scd2_change_labels,
    "actor_scd2_expand": actors.actor_scd2_expand,
    "actor_film_quality_transitions": actors.actor_film_quality_transitions,
    "user_devices_cumulated_retention": web.user_devices_cumulated_retention,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF")


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_cartesian_products_or_python(spark, name):
    text = plan_text(BUILDERS[name](spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_dimension_gathers_with_partial_aggregation_and_prunes_columns(spark):
    text = plan_text(BUILDERS["player_dimension"](spark, data_dir("sf0.01")))
    assert "partial_collect_set" in text
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "netrtg" not in text and "usg_pct" not in text


def test_top_k_is_trimmed_before_the_exchange(spark):
    for name in ("top_single_game_scores", "season_scoring_leaders", "actor_top_films_by_votes"):
        text = plan_text(BUILDERS[name](spark, data_dir("sf0.01")))
        assert "WindowGroupLimit" in text and "Partial" in text, name


def test_browser_activity_is_reduced_before_the_device_join(spark):
    text = plan_text(web.browser_days(spark, data_dir("sf0.01")))
    join_at = text.index("Join")
    first_agg = text.index("HashAggregate")
    assert first_agg < join_at or "partial" in text.lower()
    assert "referrer" not in text.split("ReadSchema")[1].split("\n")[0]


def test_keyed_dedup_is_partially_aggregated(spark):
    text = plan_text(games.game_details_key_dedup(spark, data_dir("sf0.01")))
    assert "partial_min" in text


def test_player_vertices_read_only_their_columns(spark):
    text = plan_text(graph.player_vertices(spark, data_dir("sf0.01")))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.count(":") == 5 and "plus_minus" not in text      # struct<name:type,...>


def test_player_reports_read_the_stored_fact_table_without_a_shuffle(spark, tmp_path):
    stored = games.fact_by_player(spark, data_dir("sf0.001"), str(tmp_path))
    assert "Exchange" not in plan_text(games.player_form(stored))


def test_pairs_are_counted_without_the_groups_of_each(spark):
    assert "count(distinct" not in plan_text(graph.player_pair_edges(spark, data_dir("sf0.01")))


def test_larger_tables_get_more_tasks_of_the_same_size(spark):
    dealt = in_even_tasks(spark.range(10).toDF("k"), 80_000_000, ["k"])
    assert dealt.rdd.getNumPartitions() == 40
