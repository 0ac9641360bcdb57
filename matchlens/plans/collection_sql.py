"""Reference SQL (DuckDB dialect) for the collection jobs, over a view ``event_docs``.

Each constant states, in plain SQL, what the job of the same name returns; the
tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from matchlens.sources.collection import COLLECTION_FIELDS

_JSON_TYPES = {
    "string": ("('VARCHAR')", "json_extract_string(body, '$.{f}')"),
    "int": ("('UBIGINT', 'BIGINT')", "TRY_CAST(json_extract(body, '$.{f}') AS INTEGER)"),
    "bigint": ("('UBIGINT', 'BIGINT')", "TRY_CAST(json_extract(body, '$.{f}') AS BIGINT)"),
    "double": ("('UBIGINT', 'BIGINT', 'DOUBLE')", "CAST(json_extract(body, '$.{f}') AS DOUBLE)"),
    "boolean": ("('BOOLEAN')", "CAST(json_extract(body, '$.{f}') AS BOOLEAN)"),
}


def _field(name: str, kind: str) -> str:
    types, value = _JSON_TYPES[kind]
    return f"CASE WHEN json_type(body, '$.{name}') IN {types} THEN {value.format(f=name)} END AS {name}"


# Typed collection rows: each field converts only when its JSON type fits.
DOCS_CTE = "docs AS (SELECT doc_id, " + ", ".join(_field(n, k) for n, k in COLLECTION_FIELDS) + " FROM event_docs)"

WEAPON_KILLS_SQL = f"""WITH {DOCS_CTE}
SELECT killerweapon AS weapon, count(*) AS kills FROM docs WHERE event = 'kill'
GROUP BY 1 ORDER BY kills DESC, weapon NULLS FIRST"""

WEAPON_HEADSHOT_RATE_SQL = f"""WITH {DOCS_CTE}
SELECT killerweapon AS weapon, count(*) AS kills, count(*) FILTER (WHERE headshot) AS headshots,
       100.0 * count(*) FILTER (WHERE headshot) / count(*) AS headshot_pct
FROM docs WHERE event = 'kill' GROUP BY 1"""

SIDE_BALANCE_SQL = f"""WITH {DOCS_CTE},
w AS (SELECT lower(map) AS map, count(*) FILTER (WHERE winningfaction = 'CounterTerrorist') AS ct_wins,
             count(*) FILTER (WHERE winningfaction = 'Terrorist') AS t_wins
      FROM docs WHERE event = 'roundResults' AND winningfaction IN ('CounterTerrorist', 'Terrorist') GROUP BY 1)
SELECT map, ct_wins, t_wins, 100.0 * ct_wins / (ct_wins + t_wins) AS ct_pct, 100.0 * t_wins / (ct_wins + t_wins) AS t_pct
FROM w ORDER BY map"""

SIDE_BALANCE_LEGACY_SQL = f"""WITH {DOCS_CTE},
w AS (SELECT lower(map) AS map, count(*) FILTER (WHERE coalesce(winningfaction, '') <> 'Terrorist') AS ct_wins,
             count(*) FILTER (WHERE winningfaction = 'Terrorist') AS t_wins
      FROM docs WHERE event = 'roundResults' GROUP BY 1)
SELECT map, ct_wins, t_wins, 100.0 * ct_wins / (ct_wins + t_wins) AS ct_pct, 100.0 * t_wins / (ct_wins + t_wins) AS t_pct
FROM w ORDER BY map"""

ROUND_ECONOMY_CLASS_SQL = f"""WITH {DOCS_CTE}
SELECT doc_id, CASE
  WHEN winningfaction NOT IN ('CounterTerrorist', 'Terrorist') OR winningfaction IS NULL
       OR ctequipvalue IS NULL OR tequipvalue IS NULL THEN NULL
  WHEN abs(ctequipvalue::BIGINT - tequipvalue::BIGINT) <= 3500 THEN 'winEqualValue'
  WHEN (ctequipvalue > tequipvalue AND winningfaction = 'CounterTerrorist')
    OR (tequipvalue > ctequipvalue AND winningfaction = 'Terrorist') THEN 'winHighValue'
  ELSE 'winLowValue' END AS outcome
FROM docs WHERE event = 'roundResults'"""

ECONOMY_OUTCOMES_SQL = f"""SELECT outcome, count(*) AS rounds FROM ({ROUND_ECONOMY_CLASS_SQL}) c
WHERE outcome IS NOT NULL GROUP BY 1"""

ECONOMY_OUTCOMES_LEGACY_SQL = f"""WITH {DOCS_CTE},
c AS (SELECT CASE
  WHEN abs(ctequipvalue::BIGINT - tequipvalue::BIGINT) <= 3500 THEN 'winEqualValue'
  WHEN winningfaction = 'CounterTerrorist' AND ctequipvalue >= tequipvalue THEN 'winHighValue'
  ELSE 'winLowValue' END AS outcome
  FROM docs WHERE event = 'roundResults' AND ctequipvalue IS NOT NULL AND tequipvalue IS NOT NULL)
SELECT outcome, count(*) AS rounds FROM c GROUP BY 1"""

_MATCHES = f"""WITH {DOCS_CTE},
m AS (SELECT firstroundwinner AS f, lastroundwinner AS l FROM docs WHERE event = 'matchEnd' AND f <> '' AND l <> '')"""

_MATCHES_LEGACY = f"""WITH {DOCS_CTE},
m AS (SELECT coalesce(firstroundwinner, '') AS f, coalesce(lastroundwinner, '') AS l FROM docs WHERE event = 'matchEnd')"""

FIRST_ROUND_OUTCOMES_SQL = _MATCHES + " SELECT f = l AS converted, count(*) AS matches FROM m GROUP BY 1"
FIRST_ROUND_OUTCOMES_LEGACY_SQL = _MATCHES_LEGACY + " SELECT f = l AS converted, count(*) AS matches FROM m GROUP BY 1"

_CONVERSION = """ SELECT count(*) AS matches, count(*) FILTER (WHERE f = l) AS converted,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE f = l) / count(*) END AS pct FROM m"""
FIRST_ROUND_CONVERSION_SQL = _MATCHES + _CONVERSION
FIRST_ROUND_CONVERSION_LEGACY_SQL = _MATCHES_LEGACY + _CONVERSION

WALK_STATS_SQL = f"""WITH {DOCS_CTE}
SELECT lower(map) AS map, min(twalk) AS min_walk, avg(twalk) AS avg_walk, max(twalk) AS max_walk
FROM docs WHERE event = 'roundResults' AND twalk > 5000 AND map <> '' GROUP BY 1"""

WALK_STATS_LEGACY_SQL = f"""WITH {DOCS_CTE}
SELECT lower(map) AS map, min(twalk) FILTER (WHERE twalk > 5000) AS min_walk,
       avg(twalk) FILTER (WHERE twalk > 5000) AS avg_walk, max(twalk) FILTER (WHERE twalk > 5000) AS max_walk
FROM docs WHERE map <> '' GROUP BY 1"""

SIDE_WALK_STATS_SQL = f"""WITH {DOCS_CTE},
s AS (SELECT lower(map) AS map, 'CounterTerrorist' AS side, ctwalk AS walk FROM docs WHERE event = 'roundResults' AND map <> ''
      UNION ALL
      SELECT lower(map), 'Terrorist', twalk FROM docs WHERE event = 'roundResults' AND map <> '')
SELECT map, side, count(*) AS rounds, min(walk) AS min_walk, avg(walk) AS avg_walk, max(walk) AS max_walk
FROM s WHERE walk > 5000 GROUP BY 1, 2"""

COERCE_WALK_SQL = f"WITH {DOCS_CTE} SELECT doc_id, twalk FROM docs WHERE event = 'roundResults'"

TOP_FRAGGER_LEADERBOARD_SQL = f"""WITH {DOCS_CTE}
SELECT topfraggerid AS player_id, count(*) AS rounds_topped, sum(topfraggerkills)::BIGINT AS kills, max(topfraggerkills) AS best
FROM docs WHERE event = 'roundResults' AND topfraggerid <> 0 AND topfraggerkills > 0
GROUP BY 1 ORDER BY rounds_topped DESC, player_id"""

_POS = """CASE WHEN regexp_full_match(trim_part, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
     THEN TRY_CAST(trim_part AS DOUBLE) END"""


def _coord(text: str, i: int) -> str:
    part = f"split_part({text}, ';', {i + 1})"
    after = f"CASE WHEN {part} LIKE '%:%' THEN substr({part}, instr({part}, ':') + 1) END"
    num = _POS.replace("trim_part", after)
    # A part index beyond the number of parts has no coordinate.
    return f"CASE WHEN len(string_split({text}, ';')) > {i} AND isfinite({num}) THEN {num} END"


PARSE_KILL_POSITIONS_SQL = f"""WITH {DOCS_CTE}
SELECT doc_id, {_coord('killerposition', 0)} AS killer_x, {_coord('killerposition', 1)} AS killer_y,
       {_coord('killerposition', 2)} AS killer_z, {_coord('killedposition', 0)} AS victim_x,
       {_coord('killedposition', 1)} AS victim_y, {_coord('killedposition', 2)} AS victim_z
FROM docs WHERE event = 'kill'"""

RADAR_PIXELS_SQL = f"""WITH {DOCS_CTE},
k AS (SELECT doc_id, lower(map) AS map, {_coord('killedposition', 0)} AS x, {_coord('killedposition', 1)} AS y
      FROM docs WHERE event = 'kill')
SELECT doc_id, k.map, (x - c.pos_x) / c.scale AS px, (c.pos_y - y) / c.scale AS py
FROM k LEFT JOIN map_calibration c ON c.map = k.map"""

KILL_DENSITY_GRID_SQL = f"""SELECT map, floor(px / 32)::BIGINT AS cell_x, floor(py / 32)::BIGINT AS cell_y, count(*) AS kills
FROM ({RADAR_PIXELS_SQL}) r WHERE px IS NOT NULL AND py IS NOT NULL GROUP BY 1, 2, 3"""

_PIECES = "list_slice(string_split({eq}, 'END'), 1, len(string_split({eq}, 'END')) - 1)"

DECODE_LOADOUTS_SQL = f"""WITH {DOCS_CTE},
s AS (SELECT doc_id, 'CounterTerrorist' AS side, ctequipment AS eq FROM docs WHERE event = 'roundResults' AND ctequipment IS NOT NULL
      UNION ALL SELECT doc_id, 'Terrorist', tequipment FROM docs WHERE event = 'roundResults' AND tequipment IS NOT NULL),
p AS (SELECT doc_id, side, unnest({_PIECES.format(eq='eq')}) AS piece,
             unnest(range(len({_PIECES.format(eq='eq')}))) AS player FROM s)
SELECT doc_id, side, player::INT AS player, list_filter(string_split(piece, '-'), lambda x: x <> '') AS weapons FROM p"""


def _basket(piece: str) -> str:
    text = f"regexp_replace(replace(replace({piece}, 'Knife', ''), 'Bomb', ''), 'Flash', 'Flash1')"
    items = f"list_sort(list_distinct(list_filter(string_split({text}, '-'), lambda x: x <> '')))"
    return f"CASE WHEN len({items}) > 0 THEN {items} ELSE ['empty'] END"


WINNING_BASKETS_SQL = f"""WITH {DOCS_CTE},
w AS (SELECT doc_id, CASE winningfaction WHEN 'CounterTerrorist' THEN ctequipment WHEN 'Terrorist' THEN tequipment END AS eq
      FROM docs WHERE event = 'roundResults' AND winningfaction IN ('CounterTerrorist', 'Terrorist')),
p AS (SELECT doc_id, unnest({_PIECES.format(eq='eq')}) AS piece, unnest(range(len({_PIECES.format(eq='eq')}))) AS player
      FROM w WHERE eq IS NOT NULL)
SELECT doc_id, player::INT AS player, {_basket('piece')} AS items FROM p"""

WINNING_BASKETS_LEGACY_SQL = f"""WITH {DOCS_CTE},
w AS (SELECT doc_id, CASE WHEN winningfaction = 'CounterTerrorist' THEN ctequipment ELSE tequipment END AS eq
      FROM docs WHERE event = 'roundResults')
SELECT doc_id, 0 AS player, {_basket("CASE WHEN NOT contains(eq, 'END') THEN eq ELSE string_split(eq, 'END')[1] END")} AS items
FROM w WHERE eq IS NOT NULL AND (NOT contains(eq, 'END') OR len(list_filter(string_split(eq, 'END'), lambda x: x <> '')) > 0)"""
