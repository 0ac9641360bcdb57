"""Reference SQL (DuckDB dialect) for the replay jobs, over views of the decoded tables.

These statements follow the definitions directly: per-demo windows over every
event and correlated look-ups, which suit a single-machine check, not a cluster.
"""

from __future__ import annotations

_CT, _T = "'CounterTerrorist'", "'Terrorist'"

# Deduplicated events, segments, the live segment, and live events with epochs.
LIVE_CTE = f"""ev AS (SELECT DISTINCT ON (demo, seq) * FROM game_events ORDER BY demo, seq),
seg AS (SELECT *, (count(*) FILTER (WHERE kind = 'match_started')
        OVER (PARTITION BY demo ORDER BY seq ROWS UNBOUNDED PRECEDING))::INT AS segment FROM ev),
seg_ends AS (SELECT demo, segment, count(*) AS n FROM seg WHERE kind = 'round_end' GROUP BY ALL),
starts AS (SELECT demo, count(*) FILTER (WHERE kind = 'match_started') AS ms FROM ev GROUP BY demo),
live_seg AS (SELECT s.demo, coalesce((SELECT min(e.segment) FROM seg_ends e WHERE e.demo = s.demo AND e.n > 16), s.ms)::INT AS segment
             FROM starts s),
live AS (SELECT seg.*, (count(*) FILTER (WHERE kind = 'round_start') OVER w)::INT AS epoch,
                (count(*) FILTER (WHERE kind = 'round_end') OVER w)::INT AS round_index
         FROM seg JOIN live_seg l USING (demo, segment)
         WINDOW w AS (PARTITION BY seg.demo ORDER BY seq ROWS UNBOUNDED PRECEDING)),
re AS (SELECT * FROM live WHERE kind = 'round_end'),
snap AS (SELECT DISTINCT * FROM player_states),
side_rows AS (SELECT * FROM snap WHERE side IN ({_CT}, {_T}))"""

MATCH_SEGMENTS_SQL = f"WITH {LIVE_CTE} SELECT demo, seq, kind, segment FROM seg"
LIVE_SEGMENT_SQL = f"WITH {LIVE_CTE} SELECT demo, segment FROM live_seg"
LIVE_EVENTS_SQL = f"WITH {LIVE_CTE} SELECT demo, seq, kind, segment FROM live"
ROUND_EPOCHS_SQL = f"WITH {LIVE_CTE} SELECT demo, seq, kind, epoch, round_index FROM live"

EXTRACT_KILLS_SQL = f"""WITH {LIVE_CTE}
SELECT l.demo, l.seq, h.map, killer_id, killer_pos, weapon, headshot, penetrated, victim_id, victim_pos
FROM live l LEFT JOIN demo_headers h USING (demo)
WHERE kind = 'player_killed' AND killer_id IS NOT NULL AND victim_id IS NOT NULL AND weapon IS NOT NULL"""

EXTRACT_GRENADES_SQL = f"""WITH {LIVE_CTE}
SELECT l.demo, l.seq, CASE kind WHEN 'smoke' THEN 'smokeNade' WHEN 'fire' THEN 'fireNade' WHEN 'flash' THEN 'flashNade'
  WHEN 'decoy' THEN 'decoyNade' WHEN 'he' THEN 'heNadeExplodedNade' END AS event, h.map, pos
FROM live l LEFT JOIN demo_headers h USING (demo) WHERE kind IN ('smoke', 'fire', 'flash', 'decoy', 'he')"""


def _player(p: str) -> str:
    side = f"CASE WHEN {p}_side = {_CT} THEN 'CT' WHEN {p}_side = {_T} THEN 'T' ELSE '' END"
    return f"'<' || coalesce({p}_name, '') || '><' || {p}_id::VARCHAR || '><' || {side} || '>'"


KILL_FEED_SQL = f"""WITH {LIVE_CTE}
SELECT demo, seq, {_player('killer')}
  || CASE WHEN assister_id IS NOT NULL THEN ' + ' || {_player('assister')} ELSE '' END
  || ' [' || weapon || ']' || CASE WHEN headshot THEN '[HS]' ELSE '' END || CASE WHEN penetrated > 0 THEN '[Wall]' ELSE '' END
  || ' ' || {_player('victim')} AS line
FROM live WHERE kind = 'player_killed' AND killer_id IS NOT NULL AND victim_id IS NOT NULL AND weapon IS NOT NULL"""


def _sums(at: str, expr: str, side: str, extra: str = "TRUE") -> str:
    return (f"(SELECT coalesce(sum({expr}), 0) FROM side_rows s WHERE s.demo = r.demo AND s.seq = {at} "
            f"AND s.side = {side} AND {extra})::INT")


_LAST_START = "(SELECT max(x.seq) FROM live x WHERE x.demo = r.demo AND x.kind = 'round_start' AND x.seq < r.seq)"
_LAST_FREEZE = "(SELECT max(x.seq) FROM live x WHERE x.demo = r.demo AND x.kind = 'freezetime_ended' AND x.seq < r.seq)"

START_MONEY_SQL = f"""WITH {LIVE_CTE}
SELECT demo, seq, {_sums(_LAST_START, 'money', _CT)} AS ct_start_money, {_sums(_LAST_START, 'money', _T)} AS t_start_money FROM re r"""

SAVED_EQUIPMENT_SQL = f"""WITH {LIVE_CTE}
SELECT demo, seq, {_sums(_LAST_START, 'equip_value', _CT, 'alive')} AS ct_saved,
       {_sums(_LAST_START, 'equip_value', _T, 'alive')} AS t_saved FROM re r"""

EQUIPMENT_VALUE_SQL = f"""WITH {LIVE_CTE}
SELECT demo, seq, {_sums(_LAST_FREEZE, 'equip_value', _CT)} AS ct_equip_value,
       {_sums(_LAST_FREEZE, 'equip_value', _T)} AS t_equip_value FROM re r"""

SURVIVORS_SQL = f"""WITH {LIVE_CTE}
SELECT demo, seq, {_sums('r.seq', '1', _CT, 'alive')} AS ct_survivors, {_sums('r.seq', '1', _T, 'alive')} AS t_survivors FROM re r"""

TEAM_KDA_SQL = f"""WITH {LIVE_CTE}
SELECT demo, seq, {_sums('r.seq', 'kills', _CT)} AS ct_kills, {_sums('r.seq', 'kills', _T)} AS t_kills,
  {_sums('r.seq', 'deaths', _CT)} AS ct_deaths, {_sums('r.seq', 'deaths', _T)} AS t_deaths,
  {_sums('r.seq', 'assists', _CT)} AS ct_assists, {_sums('r.seq', 'assists', _T)} AS t_assists FROM re r"""

# The window of a round end: live events of its epoch with smaller seq.
_WINDOW = "w.demo = r.demo AND w.epoch = r.epoch AND w.seq < r.seq"

BOMB_COUNTS_SQL = f"""WITH {LIVE_CTE}
SELECT r.demo, r.seq, count(*) FILTER (WHERE w.kind = 'bomb_planted')::INT AS plants,
       count(*) FILTER (WHERE w.kind = 'bomb_defused')::INT AS defuses
FROM re r LEFT JOIN live w ON {_WINDOW} GROUP BY r.demo, r.seq"""


def _walk(side: str) -> str:
    return (f"(SELECT coalesce(sum(sqrt(s.velocity.x ^ 2 + s.velocity.y ^ 2 + s.velocity.z ^ 2)), 0) "
            f"FROM live w JOIN side_rows s ON s.demo = w.demo AND s.seq = w.seq "
            f"WHERE {_WINDOW} AND w.kind = 'tick_done' AND s.side = {side}) * h.tick_time")


TEAM_DISTANCE_SQL = f"""WITH {LIVE_CTE}
SELECT r.demo, r.seq, {_walk(_CT)} AS ct_walk, {_walk(_T)} AS t_walk FROM re r LEFT JOIN demo_headers h USING (demo)"""


def _kits(side: str) -> str:
    return (f"(SELECT coalesce(string_agg(array_to_string(list_append(s.weapons, 'END'), '-'), '-' "
            f"ORDER BY w.seq, s.slot, s.player_id, s.weapons, s.alive, s.money, s.equip_value), '') "
            f"FROM live w JOIN side_rows s ON s.demo = w.demo AND s.seq = w.seq "
            f"WHERE {_WINDOW} AND w.kind = 'freezetime_ended' AND s.side = {side})")


ROUND_LOADOUTS_SQL = f"""WITH {LIVE_CTE}
SELECT r.demo, r.seq, {_kits(_CT)} AS ct_equipment, {_kits(_T)} AS t_equipment FROM re r"""

TOP_FRAGGER_SQL = f"""WITH {LIVE_CTE},
k AS (SELECT r.demo, r.seq, w.killer_id, count(*) AS n, min(w.seq) AS first FROM re r JOIN live w ON {_WINDOW}
      WHERE w.kind = 'player_killed' AND w.killer_id IS NOT NULL GROUP BY ALL),
b AS (SELECT demo, seq, arg_max(killer_id, (n, -first)) AS id, max(n) AS n FROM k GROUP BY ALL)
SELECT r.demo, r.seq, coalesce(b.id, 0)::BIGINT AS top_fragger_id, coalesce(b.n, 0)::INT AS top_fragger_kills
FROM re r LEFT JOIN b USING (demo, seq)"""

RUNNING_SCORE_SQL = f"""WITH {LIVE_CTE},
flags AS (SELECT r.demo, r.seq, r.winner,
  (SELECT count(*) FROM live x WHERE x.demo = r.demo AND x.kind = 'last_round_half' AND x.seq < r.seq
     AND x.seq > coalesce((SELECT max(p.seq) FROM re p WHERE p.demo = r.demo AND p.seq < r.seq), -9223372036854775808)) > 0 AS swap
  FROM re r),
par AS (SELECT *, coalesce(sum(swap::INT) OVER (PARTITION BY demo ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS parity
        FROM flags),
sc AS (SELECT *, sum(CASE WHEN (winner = {_CT} AND parity = 0) OR (winner = {_T} AND parity = 1) THEN 1 ELSE 0 END)
                   OVER (PARTITION BY demo ORDER BY seq ROWS UNBOUNDED PRECEDING) AS a,
                 sum(CASE WHEN (winner = {_T} AND parity = 0) OR (winner = {_CT} AND parity = 1) THEN 1 ELSE 0 END)
                   OVER (PARTITION BY demo ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b FROM par)
SELECT demo, seq, (a + b)::INT AS round_number, (CASE WHEN parity = 0 THEN a ELSE b END)::INT AS ct_score,
       (CASE WHEN parity = 0 THEN b ELSE a END)::INT AS t_score FROM sc"""

_CLAN = f"CASE WHEN winner = {_CT} THEN coalesce(ct_clan, '') WHEN winner = {_T} THEN coalesce(t_clan, '') END"

FIRST_LAST_WINNER_SQL = f"""WITH {LIVE_CTE},
w AS (SELECT demo, max({_CLAN}) FILTER (WHERE round_index = 1) AS f, arg_max({_CLAN}, seq) FILTER (WHERE {_CLAN} IS NOT NULL) AS l
      FROM re GROUP BY demo)
SELECT s.demo, coalesce(w.f, '') AS first_round_winner, coalesce(w.l, '') AS last_round_winner
FROM starts s LEFT JOIN w USING (demo)"""

MATCH_RESULTS_SQL = f"""SELECT h.demo, h.map, h.end_time, h.client_name, h.network_protocol, h.protocol, h.signon_length,
  h.playback_time, replace(coalesce(w.first_round_winner, ''), ' ', '') AS first_round_winner,
  replace(coalesce(w.last_round_winner, ''), ' ', '') AS last_round_winner
FROM demo_headers h LEFT JOIN ({FIRST_LAST_WINNER_SQL}) w USING (demo)"""

SCOREBOARD_SQL = f"""WITH {LIVE_CTE}
SELECT s.demo, s.seq, slot, player_id, side, kills, deaths, assists,
  (rank() OVER (PARTITION BY s.demo, s.seq, side ORDER BY kills DESC))::INT AS rank
FROM side_rows s JOIN re r ON r.demo = s.demo AND r.seq = s.seq"""

ROUND_RESULTS_SQL = f"""SELECT b.demo, b.seq, b.map, rs.round_number, rs.ct_score, rs.t_score, sv.ct_survivors, sv.t_survivors,
  sm.ct_start_money, sm.t_start_money, eq.ct_equip_value, eq.t_equip_value, se.ct_saved, se.t_saved,
  td.ct_walk, td.t_walk, kda.ct_kills, kda.t_kills, kda.ct_deaths, kda.t_deaths, kda.ct_assists, kda.t_assists,
  bc.plants, bc.defuses, tf.top_fragger_id, tf.top_fragger_kills, b.winner AS winning_faction, lo.ct_equipment, lo.t_equipment
FROM (WITH {LIVE_CTE} SELECT r.demo, r.seq, r.winner, h.map FROM re r LEFT JOIN demo_headers h USING (demo)) b
JOIN ({RUNNING_SCORE_SQL}) rs USING (demo, seq) JOIN ({SURVIVORS_SQL}) sv USING (demo, seq)
JOIN ({START_MONEY_SQL}) sm USING (demo, seq) JOIN ({EQUIPMENT_VALUE_SQL}) eq USING (demo, seq)
JOIN ({SAVED_EQUIPMENT_SQL}) se USING (demo, seq) JOIN ({TEAM_DISTANCE_SQL}) td USING (demo, seq)
JOIN ({TEAM_KDA_SQL}) kda USING (demo, seq) JOIN ({BOMB_COUNTS_SQL}) bc USING (demo, seq)
JOIN ({TOP_FRAGGER_SQL}) tf USING (demo, seq) JOIN ({ROUND_LOADOUTS_SQL}) lo USING (demo, seq)"""

_KNOWN = ("'match_started', 'round_start', 'freezetime_ended', 'tick_done', 'player_killed', 'bomb_planted', "
          "'bomb_defused', 'last_round_half', 'round_end', 'smoke', 'fire', 'flash', 'decoy', 'he', 'demo_end'")

VALIDATE_GAME_EVENTS_SQL = f"""WITH k AS (
  SELECT demo, seq, count(*) AS rows, max(kind) AS kind, bool_or(killer_id IS NULL) AS nk, bool_or(victim_id IS NULL) AS nv,
         bool_or(weapon IS NULL) AS nw, bool_or(winner IS NULL) AS nwin FROM game_events GROUP BY demo, seq),
i AS (
  SELECT demo, seq, 'repeated' AS issue, rows FROM k WHERE rows > 1
  UNION ALL SELECT demo, seq, 'no_header', rows FROM k WHERE demo NOT IN (SELECT demo FROM demo_headers)
  UNION ALL SELECT demo, seq, 'unknown_kind', rows FROM k WHERE kind IS NULL OR kind NOT IN ({_KNOWN})
  UNION ALL SELECT demo, seq, 'world_kill', rows FROM k WHERE kind = 'player_killed' AND nk
  UNION ALL SELECT demo, seq, 'kill_missing_victim', rows FROM k WHERE kind = 'player_killed' AND nv
  UNION ALL SELECT demo, seq, 'kill_missing_weapon', rows FROM k WHERE kind = 'player_killed' AND nw
  UNION ALL SELECT demo, seq, 'round_end_missing_winner', rows FROM k WHERE kind = 'round_end' AND nwin)
SELECT demo, seq, issue, rows FROM i"""

VALIDATE_PLAYER_STATES_SQL = """WITH d AS (SELECT *, count(*) AS copies FROM player_states GROUP BY ALL),
s AS (SELECT demo, seq, slot, sum(copies)::BIGINT AS rows, count(*) AS variants, max(copies) AS max_copies,
             bool_or(side IS NULL OR side NOT IN ('CounterTerrorist', 'Terrorist', 'Spectate')) AS bad_side,
             bool_or(money IS NULL) AS no_money FROM d GROUP BY demo, seq, slot),
e AS (SELECT demo, seq, max(kind) AS kind FROM game_events GROUP BY demo, seq),
j AS (SELECT s.*, e.kind FROM s LEFT JOIN e USING (demo, seq)),
i AS (
  SELECT demo, seq, slot, 'repeated' AS issue, rows FROM j WHERE max_copies > 1
  UNION ALL SELECT demo, seq, slot, 'slot_conflict', rows FROM j WHERE variants > 1
  UNION ALL SELECT demo, seq, slot, 'no_event', rows FROM j WHERE kind IS NULL
  UNION ALL SELECT demo, seq, slot, 'not_snapshot', rows FROM j
    WHERE kind IS NOT NULL AND kind NOT IN ('round_start', 'freezetime_ended', 'tick_done', 'round_end')
  UNION ALL SELECT demo, seq, slot, 'bad_side', rows FROM j WHERE bad_side
  UNION ALL SELECT demo, seq, slot, 'money_missing', rows FROM j WHERE no_money)
SELECT demo, seq, slot, issue, rows FROM i"""

PLAYER_KILL_STATS_SQL = f"""WITH k AS ({EXTRACT_KILLS_SQL}),
r AS (SELECT demo, killer_id AS player_id, 1 AS kk, 0 AS dd, CASE WHEN headshot THEN 1 ELSE 0 END AS hh FROM k
      UNION ALL SELECT demo, victim_id, 0, 1, 0 FROM k)
SELECT player_id, sum(kk)::BIGINT AS kills, sum(dd)::BIGINT AS deaths, sum(hh)::BIGINT AS headshots,
       CASE WHEN sum(kk) > 0 THEN 100.0 * sum(hh) / sum(kk) END AS headshot_pct, count(DISTINCT demo) AS matches
FROM r WHERE player_id <> 0 GROUP BY player_id"""
