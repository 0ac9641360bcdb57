"""Player snapshots are shuffled only as far as the result needs them."""

from __future__ import annotations

import re

from matchlens.operators.keys import likely_among, row_code
from matchlens.operators.quality import player_state_issues
from matchlens.operators.replay import snapshot_sums, speed_sums

STATES = """demo string, seq long, slot int, player_id long, side string, alive boolean, money int, equip_value int,
    weapons array<string>, velocity struct<x: double, y: double, z: double>, kills int, deaths int, assists int"""


def state(seq, slot, speed=3.0, weapons=("Knife",), money=800):
    return ("a", seq, slot, slot, "Terrorist", True, money, 200, list(weapons), (speed, 0.0, 0.0), 0, 0, 0)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def shuffled(df):
    """The columns that reach each shuffle of the physical plan."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)


def test_state_checks_shuffle_no_whole_rows(spark):
    states = spark.createDataFrame([state(1, 0), state(1, 0), state(1, 1), state(1, 1, money=None)], STATES)
    events = spark.createDataFrame([("a", 1, "tick_done")], "demo string, seq long, kind string")
    issues = player_state_issues(states, events)
    assert {(r["slot"], r["issue"], r["rows"]) for r in issues.collect()} == {
        (0, "repeated", 2), (1, "slot_conflict", 2), (1, "money_missing", 2)}
    assert shuffled(issues) and not any("weapons" in c or "velocity" in c for c in shuffled(issues))


def test_speeds_count_repeats_once_and_shuffle_no_whole_rows(spark):
    states = spark.createDataFrame([state(1, 0), state(1, 0), state(1, 1), state(2, 0)], STATES)
    events = spark.createDataFrame([("a", 1, "tick_done")], "demo string, seq long, kind string")
    sums = speed_sums(events, states)
    assert [(r["seq"], r["ct_speed"], r["t_speed"]) for r in sums.collect()] == [(1, None, 6.0)]
    assert shuffled(sums) and not any("weapons" in c or "velocity" in c for c in shuffled(sums))


def test_speeds_are_summed_before_they_meet_the_events(spark):
    states = spark.createDataFrame([state(1, 0), state(1, 1)], STATES)
    events = spark.createDataFrame([("a", 1, "tick_done"), ("a", 1, "tick_done")], "demo string, seq long, kind string")
    sums = speed_sums(events, states)
    assert [(r["seq"], r["t_speed"]) for r in sums.collect()] == [(1, 6.0)]
    assert plan(sums).index("Join") < plan(sums).index("Aggregate")


def test_snapshots_of_other_events_go_before_the_shuffle(spark):
    states = spark.createDataFrame([state(i, 0) for i in range(2000)], STATES)
    events = spark.createDataFrame([("a", i, "round_end") for i in (5, 70, 5)], "demo string, seq long, kind string")
    near = {r["seq"] for r in likely_among(states, events, ["demo", "seq"]).collect()}
    assert {5, 70} <= near and len(near) < 20
    assert "getbit" in plan(snapshot_sums(events, states))
    assert {(r["seq"], r["t_money"]) for r in snapshot_sums(events, states).collect()} == {(5, 800), (70, 800)}


def test_row_codes_tell_where_nulls_stand(spark):
    rows = [(None, 1, ["a", None], (1.0, None)), (1, None, ["a", None], (1.0, None)), (1, None, [None, "a"], (1.0, None)),
            (1, None, [None, "a"], (None, 1.0)), (1, None, None, (None, 1.0)), (1, None, [], (None, 1.0)), (1, None, [], None)]
    df = spark.createDataFrame(rows + rows, "a int, b int, c array<string>, d struct<x: double, y: double>")
    assert df.select(row_code(df)).distinct().count() == len(rows)
