"""Worked cases for the operators on small rows built here, including NULLs,
repeats and boundary values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge.functions.columns import (QUALITY_BOUNDS, SCORING_BOUNDS, classify, clock_minutes,
                                        contains_token, event_day, event_instant, json_object)
from dimforge.operators.activity import (activity_flags, activity_lists, datelist_backfill,
                                         datelist_bits, datelist_step)
from dimforge.operators.checks import domain_violations, key_violations
from dimforge.operators.cumulative import (cumulative_dimension, cumulative_dimension_multi,
                                           period_spine)
from dimforge.operators.metrics import metric_array_step, metric_arrays
from dimforge.operators.ranking import longest_run, top_k_with_ties
from dimforge.operators.scd import scd2_build, scd2_expand, scd2_merge
from dimforge.sources.storage import upsert
from dimforge.sources.tables import SchemaMismatch, check_schema

D = dt.date


def test_spine_is_empty_when_first_period_is_after_end(spark):
    df = spark.createDataFrame([("a", 2005)], "k string, p int")
    assert period_spine(df, ["k"], "p", 2000, 2003).count() == 0


def test_spine_marks_present_periods_and_ignores_repeats(spark):
    df = spark.createDataFrame([("a", 2001), ("a", 2001), ("a", 2003)], "k string, p int")
    rows = period_spine(df, ["k"], "p", 2000, 2004).orderBy("p").collect()
    assert [(r.p, r.has_row) for r in rows] == [(2001, True), (2002, False), (2003, True), (2004, False)]


def test_tiers_use_strict_bounds_and_null_is_bad(spark):
    df = spark.createDataFrame([(20.1,), (20.0,), (15.0,), (10.0,), (None,)], "m double")
    got = [r[0] for r in df.select(classify("m", SCORING_BOUNDS)).collect()]
    assert got == ["star", "good", "average", "bad", "bad"]


def test_cumulative_dimension_carries_history_through_idle_periods(spark):
    facts = spark.createDataFrame([("p", 2000, 22.0, "x"), ("p", 2002, 12.0, None)],
                                  "k string, season int, pts float, college string")
    dim = cumulative_dimension(facts, ["k"], "season", ["season", "pts"], ["college"], "pts",
                               SCORING_BOUNDS, 2000, 2003, "stats", "tier", "since", "current")
    rows = dim.orderBy("current").collect()
    got = [(r.current, len(r.stats), r.tier, r.since, r.is_active, r.college) for r in rows]
    assert got == [(2000, 1, "star", 0, True, "x"), (2001, 1, "star", 1, False, "x"),
                   (2002, 2, "average", 0, True, "x"), (2003, 2, "average", 1, False, "x")]


def test_multi_fact_dimension_holds_last_rated_mean_and_merges_spellings(spark):
    credits = spark.createDataFrame(
        [("a1", "Ann", 2000, "f1", 9.0), ("a1", "ANN", 2000, "f2", 7.0), ("a1", "Ann", 2001, "f3", None),
         ("a1", "Ann", 2001, "f3", None)],
        "id string, name string, year int, film string, rating float")
    dim = cumulative_dimension_multi(credits, ["id"], "year", ["year", "film", "rating"], ["film", "rating"],
                                     ["name"], "rating", QUALITY_BOUNDS, 2000, 2001, "films", "quality",
                                     "current")
    rows = dim.orderBy("current").collect()
    assert [(r.current, len(r.films), r.quality, r.is_active, r.name) for r in rows] == [
        (2000, 2, "good", True, "Ann"), (2001, 3, "good", True, "Ann")]


def test_scd2_build_splits_a_b_a_and_treats_null_as_a_value(spark):
    df = spark.createDataFrame([("e", 1, "A"), ("e", 2, "A"), ("e", 3, "B"), ("e", 4, "A"),
                                ("f", 1, "A"), ("f", 2, None), ("f", 3, "A")], "k string, p int, a string")
    out = scd2_build(df, ["k"], "p", ["a"], 4, "s", "e_", stamp_col="stamp")
    got = sorted(((r.k, r.s, r.e_, r.a, r.stamp) for r in out.collect()))
    assert got == [("e", 1, 2, "A", 4), ("e", 3, 3, "B", 4), ("e", 4, 4, "A", 4),
                   ("f", 1, 1, "A", 4), ("f", 2, 2, None, 4), ("f", 3, 3, "A", 4)]


def test_scd2_build_cutoff_stamps_as_of(spark):
    df = spark.createDataFrame([("e", p, "A") for p in (1, 2, 3)], "k string, p int, a string")
    assert [(r.s, r.e_, r.stamp) for r in scd2_build(df, ["k"], "p", ["a"], 2, "s", "e_", "stamp").collect()] \
        == [(1, 2, 2)]


def test_scd2_merge_extends_closes_keeps_absent_and_opens_new(spark):
    scd = spark.createDataFrame([("x", "A", 1, 2), ("y", "A", 1, 2), ("z", "A", 1, 2)],
                                "k string, a string, s int, e_ int")
    snap = spark.createDataFrame([("x", "A"), ("y", "B"), ("n", "A")], "k string, a string")
    out = scd2_merge(scd, snap, ["k"], ["a"], 3, "s", "e_", stamp_col="stamp")
    got = sorted((r.k, r.a, r.s, r.e_, r.stamp) for r in out.collect())
    assert got == [("n", "A", 3, 3, 3), ("x", "A", 1, 3, 3), ("y", "A", 1, 2, 3), ("y", "B", 3, 3, 3),
                   ("z", "A", 1, 2, 3)]


def test_scd2_expand_gives_null_where_no_version_applies(spark):
    scd = spark.createDataFrame([("x", "A", 1, 2)], "k string, a string, s int, e_ int")
    got = sorted((r.p, r.a) for r in scd2_expand(scd, ["k"], ["a"], "s", "e_", 3, "p").collect())
    assert got == [(1, "A"), (2, "A"), (3, None)]


def test_json_properties_keep_nulls(spark):
    df = spark.createDataFrame([(None, 3)], "a int, b int")
    assert df.select(json_object(a=F.col("a"), b=F.col("b"))).first()[0] == '{"a":null,"b":3}'


def test_tokens_are_case_sensitive_and_null_is_false(spark):
    df = spark.createDataFrame([("DNP - rest",), ("dnp",), (None,)], "c string")
    assert [r[0] for r in df.select(contains_token("c", "DNP")).collect()] == [True, False, False]


@pytest.mark.parametrize("text,minutes", [("12:30", 12.5), ("7", 7.0), ("12.50", 12.5), ("5:07", 5 + 7 / 60),
                                          ("x:y", None), (":", None), (None, None), ("12:", 12.0)])
def test_clock_minutes(spark, text, minutes):
    got = spark.createDataFrame([(text,)], "m string").select(clock_minutes("m")).first()[0]
    assert got == pytest.approx(minutes) if minutes is not None else got is None


def test_event_time_parsing_is_exact_and_time_zone_free(spark):
    # Made-up event times for the test, including malformed and impossible ones.
    rows = [("2023-01-31 23:59:59.123456",), ("2023-01-01 00:00:00",), ("2023-01-01 00:00:00.5",),
            ("2023-02-30 00:00:00",), ("2023-01-01T00:00:00",), ("junk",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(event_day("t"), event_instant("t").cast("string")).collect()]
    assert got[0][0] == D(2023, 1, 31) and got[1] == (D(2023, 1, 1), "2023-01-01 00:00:00")
    assert got[2][0] == D(2023, 1, 1)
    assert all(g == (None, None) for g in got[3:])


def test_datelist_step_appends_carries_and_starts(spark):
    prior = spark.createDataFrame([(1, [D(2023, 1, 1)]), (2, [D(2023, 1, 1)])], "u int, dates array<date>")
    today = spark.createDataFrame([(1,), (1,), (3,)], "u int")
    got = {r.u: r.dates for r in datelist_step(prior, today, ["u"], D(2023, 1, 2), "dates").collect()}
    assert got == {1: [D(2023, 1, 1), D(2023, 1, 2)], 2: [D(2023, 1, 1)], 3: [D(2023, 1, 2)]}


def test_datelist_backfill_equals_repeated_steps(spark):
    hits = spark.createDataFrame([(1, D(2023, 1, 1)), (1, D(2023, 1, 3)), (2, D(2023, 1, 2)),
                                  (None, D(2023, 1, 2)), (2, None)], "u int, day date")
    lists = activity_lists(hits, ["u"], "day", D(2023, 1, 1), D(2023, 1, 3))
    back = {(r.u, r.date): r.dates for r in datelist_backfill(lists, ["u"], D(2023, 1, 3), "dates").collect()}
    prior = None
    stepped = {}
    for day in (D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 3)):
        today = hits.where(F.col("u").isNotNull() & (F.col("day") == day)).select("u")
        prior = datelist_step(prior, today, ["u"], day, "dates")
        stepped.update({(r.u, r.date): r.dates for r in prior.collect()})
    assert back == stepped


@pytest.mark.parametrize("ages,bits,weekly", [([0], 0x80000000, True), ([1], 0x40000000, True),
                                              ([7], 0x01000000, False), ([30], 0x00000002, False),
                                              ([31], 0, False), ([0, 6, 30], 0x82000002, True)])
def test_bit_layout(spark, ages, bits, weekly):
    as_of = D(2023, 1, 31)
    dates = [as_of - dt.timedelta(days=a) for a in ages]
    df = spark.createDataFrame([(dates,)], "d array<date>").select(datelist_bits("d", as_of).alias("b"))
    row = df.select("b", *activity_flags("b")).first()
    assert row.b == bits and row.weekly_active is weekly
    assert row.active_days == sum(1 for a in ages if a <= 30)


def test_metric_step_sets_slot_pads_and_is_idempotent(spark):
    prior = spark.createDataFrame([("u", D(2023, 1, 1), "m", [1.0, 2.0]), ("v", D(2023, 1, 1), "m", [4.0, 0.0])],
                                  "k string, month_start date, metric_name string, metric_array array<double>")
    today = spark.createDataFrame([("u", 9), ("w", 5)], "k string, hits long")
    once = metric_array_step(prior, today, ["k"], "hits", D(2023, 1, 3), D(2023, 1, 1), "m")
    got = {r.k: r.metric_array for r in once.collect()}
    assert got == {"u": [1.0, 2.0, 9.0], "v": [4.0, 0.0, 0.0], "w": [0.0, 0.0, 5.0]}
    twice = metric_array_step(once, today, ["k"], "hits", D(2023, 1, 3), D(2023, 1, 1), "m")
    assert {r.k: r.metric_array for r in twice.collect()} == got


def test_metric_step_rejects_repeated_keys(spark):
    today = spark.createDataFrame([("u", 1), ("u", 2)], "k string, hits long")
    with pytest.raises(ValueError):
        metric_array_step(None, today, ["k"], "hits", D(2023, 1, 1), D(2023, 1, 1), "m")


def test_metric_arrays_fill_leading_zeros(spark):
    daily = spark.createDataFrame([("u", D(2023, 1, 3), 2)], "k string, day date, hits long")
    row = metric_arrays(daily, ["k"], "day", "hits", D(2023, 1, 1), D(2023, 1, 4), "m").first()
    assert row.metric_array == [0.0, 0.0, 2.0, 0.0]


def test_upsert_inserts_updates_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    assert sorted(map(tuple, upsert(target, source, ["k"]).collect()), key=str) == \
        sorted([("a", 1), ("b", None), ("c", 3)], key=str)


def test_key_and_domain_violations(spark):
    df = spark.createDataFrame([(1, "F"), (1, "X"), (2, None), (None, "X")], "k int, pos string")
    kv = sorted((r.key_text, r.reason, r.rows) for r in key_violations(df, ["k"], "t").collect())
    assert kv == [("", "null", 1), ("1", "duplicate", 2)]
    dv = [(r.value, r.rows) for r in domain_violations(df, "pos", ["F", "C", "G"], "t").collect()]
    assert dv == [("X", 2)]


def test_top_k_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([(v,) for v in (9, 8, 8, 7, 6)], "v int")
    got = sorted(r.v for r in top_k_with_ties(df, [], [F.col("v").desc()], 2).collect())
    assert got == [8, 8, 9]


def test_longest_run(spark):
    df = spark.createDataFrame([("t", i, w) for i, w in enumerate([1, 1, 0, 1, 1, 1, 0])],
                               "team string, i int, w int")
    row = longest_run(df, ["team"], ["i"], F.col("w") == 1, flagged_col="wins").first()
    assert (row.rows, row.longest_run, row.wins) == (7, 3, 5)


@pytest.mark.parametrize("chunk_size", [1, 2, 3, 100])
def test_chunked_longest_run_equals_single_pass(spark, chunk_size):
    flags = [1, 1, 0, 1, 1, 1, 1, 0, 0, 1, 1, 1, 1, 1, 0, 1]
    df = spark.createDataFrame([("p", i, w) for i, w in enumerate(flags)] + [("q", 0, 0)],
                               "k string, i int, w int")
    row = {r.k: r for r in longest_run(df, ["k"], ["i"], F.col("w") == 1,
                                       chunk=F.floor(F.col("i") / chunk_size), flagged_col="hits").collect()}
    assert (row["p"].rows, row["p"].longest_run, row["p"].hits) == (16, 5, 12)
    assert (row["q"].rows, row["q"].longest_run, row["q"].hits) == (1, 0, 0)


def test_schema_mismatch_is_reported(spark):
    found = spark.createDataFrame([(1,)], "game_id string").schema
    declared = spark.createDataFrame([(1,)], "game_id long").schema
    with pytest.raises(SchemaMismatch):
        check_schema(found, declared, "games")


def test_running_history_repeats_through_idle_periods(spark):
    from dimforge.operators.cumulative import running_history
    df = spark.createDataFrame([("p", 1, 5), ("p", 1, 5), ("p", 3, 7)], "k string, s int, v int")
    got = [(r.current_period, [tuple(x) for x in r.history])
           for r in running_history(df, ["k"], "s", ["s", "v"], 1, 4).orderBy("current_period").collect()]
    assert got == [(1, [(1, 5)]), (2, [(1, 5)]), (3, [(1, 5), (3, 7)]), (4, [(1, 5), (3, 7)])]


def test_activity_recency(spark):
    from dimforge.operators.cumulative import activity_recency
    df = spark.createDataFrame([("p", 1, True), ("p", 2, False), ("p", 3, None), ("p", 4, True)],
                               "k string, s int, present boolean")
    got = [(r.s, r.is_active, r.periods_since_last)
           for r in activity_recency(df, ["k"], "s", "present").orderBy("s").collect()]
    assert got == [(1, True, 0), (2, False, 1), (3, False, 2), (4, True, 0)]


def test_opposing_pairs_both_orders_and_null_roles_never_match(spark):
    from dimforge.operators.graph import opposing_pairs
    df = spark.createDataFrame([(1, "a", 10, "G"), (1, "b", 20, "G"), (1, "c", 10, None), (1, "d", 20, None),
                                (1, "a", 10, "G")], "g int, m string, t int, pos string")
    got = sorted((r.m, r.opponent_id) for r in opposing_pairs(df, "g", "t", "pos", "m").collect())
    assert got == [("a", "b"), ("b", "a")]


def test_metric_array_sum_then_daily(spark):
    from dimforge.operators.metrics import metric_array_sum, metric_array_to_daily
    arrays = spark.createDataFrame([("m", D(2023, 1, 1), [1.0, 2.0, 9.0]), ("m", D(2023, 1, 1), [4.0])],
                                   "metric_name string, month_start date, metric_array array<double>")
    summed = metric_array_sum(arrays)
    assert summed.first().metric_array == [5.0, 2.0, 9.0]
    got = sorted((r.day, r.value) for r in metric_array_to_daily(summed).collect())
    assert got == [(D(2023, 1, 1), 5.0), (D(2023, 1, 2), 2.0), (D(2023, 1, 3), 9.0)]


def _brute_shared_pairs(rows, min_groups):
    from collections import defaultdict
    rows = {r for r in rows if r[0] is not None and r[1] is not None}
    by_group = defaultdict(set)
    for g, m, v in rows:
        by_group[g].add((m, v))
    stats = defaultdict(lambda: [set(), []])
    for g, held in by_group.items():
        for a, va in held:
            for b, _ in held:
                if a < b:
                    stats[(a, b)][0].add(g)
                    if va is not None:
                        stats[(a, b)][1].append(va)
    return sorted((a, b, len(gs), min(vs, default=None), max(vs, default=None))
                  for (a, b), (gs, vs) in stats.items() if len(gs) >= min_groups)


@pytest.mark.parametrize("block", [1, 3, 256])
def test_shared_group_pairs_match_brute_force_for_any_block_size(spark, block):
    import random
    from dimforge.operators.graph import shared_group_pairs
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 9), f"m{rnd.randint(1, 12):02d}", rnd.choice([2000, 2001, 2002, None]))
            for _ in range(120)]
    # odd rows: repeats, a member twice in one group with two values, NULL group and member
    rows += rows[:10] + [(1, "m01", 1990), (1, "m01", 2030), (None, "m02", 2000), (2, None, 2000)]
    df = spark.createDataFrame(rows, "g int, m string, v int")
    for min_groups in (2, 3):
        got = sorted(tuple(r) for r in shared_group_pairs(df, "g", "m", "v", min_groups, block).collect())
        assert got == _brute_shared_pairs(rows, min_groups)


def test_members_of_one_shared_group_are_no_pair(spark):
    from dimforge.operators.graph import shared_group_pairs
    # one group of 50 members and nothing else shared: no pair qualifies
    rows = [(0, f"m{i:02d}", 2000) for i in range(50)] + [(1, "m00", 2001), (1, "m01", 2001)]
    df = spark.createDataFrame(rows, "g int, m string, v int")
    got = [tuple(r) for r in shared_group_pairs(df, "g", "m", "v", 2, block=10).collect()]
    assert got == [("m00", "m01", 2, 2000, 2001)]


def test_day_n_retention_counts_only_users_whose_day_n_is_observed(spark):
    from dimforge.operators.activity import day_n_retention
    lists = spark.createDataFrame(
        [("u1", "b", [D(2023, 1, 1), D(2023, 1, 2)]), ("u2", "b", [D(2023, 1, 1)]),
         ("u3", "b", [D(2023, 1, 3)]), ("u4", "c", [D(2023, 1, 2), D(2023, 1, 3)])],
        "user_id string, browser_type string, _days array<date>")
    got = sorted(tuple(r) for r in day_n_retention(lists, ["browser_type"], D(2023, 1, 3)).collect())
    assert got == [("b", 0, 3, 3, 1.0), ("b", 1, 2, 1, 0.5), ("b", 2, 2, 0, 0.0),
                   ("c", 0, 1, 1, 1.0), ("c", 1, 1, 1, 1.0)]


def test_months_of_activity_are_gathered_without_sorting(spark, capsys):
    hits = spark.createDataFrame([(1, D(2023, 1, 31)), (1, D(2023, 1, 1)), (1, D(2023, 1, 31)), (2, D(2023, 2, 1)),
                                  (3, D(2023, 3, 5)), (3, D(2022, 12, 31))], "u int, day date")
    for end in (D(2023, 1, 31), D(2023, 3, 5), D(2023, 3, 6)):      # 31, 64 and 65 days
        got = {r.u: r.days for r in activity_lists(hits, ["u"], "day", D(2023, 1, 1), end, "days").collect()}
        later = {2: [D(2023, 2, 1)], 3: [D(2023, 3, 5)]} if end > D(2023, 2, 1) else {}
        assert got == {1: [D(2023, 1, 1), D(2023, 1, 31)], **later}
    activity_lists(hits, ["u"], "day", D(2023, 1, 1), D(2023, 1, 31)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
