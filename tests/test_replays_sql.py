"""Replay jobs against their reference SQL, on the regular and the irregular tables."""

from __future__ import annotations

import pytest

from matchlens.plans import replays as jobs
from matchlens.plans import replays_sql as sql
from tests.conftest import assert_same, duck, folder

CASES = [
    "match_segments", "live_segment", "live_events", "round_epochs", "extract_kills", "extract_grenades",
    "kill_feed", "start_money", "saved_equipment", "equipment_value", "survivors", "team_kda", "bomb_counts",
    "team_distance", "round_loadouts", "top_fragger", "running_score", "first_last_winner", "match_results",
    "scoreboard", "round_results", "validate_game_events", "validate_player_states", "player_kill_stats",
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, data, name):
    path = folder(data)
    statement = getattr(sql, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, path), duck(path), statement)
