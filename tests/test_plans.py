"""Physical plans: no Python in batch jobs, no Cartesian products, filters reach the scans."""

from __future__ import annotations

import pytest

from matchlens.plans import collection, replays
from tests.conftest import folder

BATCH_JOBS = [
    collection.weapon_kills, collection.side_balance, collection.economy_outcomes, collection.walk_stats,
    collection.first_round_conversion, collection.side_walk_stats, collection.radar_pixels, collection.kill_density_grid,
    collection.decode_loadouts, collection.winning_baskets, collection.distinct_players_per_map,
    replays.match_segments, replays.live_events, replays.extract_kills, replays.round_results, replays.match_results,
    replays.kill_feed, replays.scoreboard, replays.player_kill_stats, replays.validate_game_events,
    replays.validate_player_states,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    plan = plan_of(job(spark, folder("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_kind_filter_reaches_the_event_scan(spark):
    plan = plan_of(replays.extract_kills(spark, folder("sf0.01")))
    assert "PushedFilters: [" in plan and "EqualTo(kind,player_killed)" in plan


def test_collection_scan_reads_only_needed_columns(spark):
    df = collection.weapon_kills(spark, folder("sf0.01"))
    plan = plan_of(df)
    assert "ReadSchema: struct<body:string>" in plan
