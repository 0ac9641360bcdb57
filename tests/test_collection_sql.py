"""Collection jobs against their reference SQL, on the regular and the irregular tables."""

from __future__ import annotations

import pytest

from matchlens.plans import collection as jobs
from matchlens.plans import collection_sql as sql
from tests.conftest import assert_same, duck, folder

ORDERED = {"weapon_kills", "side_balance", "side_balance_legacy", "top_fragger_leaderboard"}
CASES = [
    "weapon_kills", "weapon_headshot_rate", "side_balance", "side_balance_legacy", "round_economy_class",
    "economy_outcomes", "economy_outcomes_legacy", "first_round_outcomes", "first_round_outcomes_legacy",
    "first_round_conversion", "first_round_conversion_legacy", "walk_stats", "walk_stats_legacy",
    "side_walk_stats", "coerce_walk", "top_fragger_leaderboard", "parse_kill_positions", "radar_pixels",
    "kill_density_grid", "decode_loadouts", "winning_baskets", "winning_baskets_legacy",
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, data, name):
    path = folder(data)
    statement = getattr(sql, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, path), duck(path), statement, ordered=name in ORDERED)
