"""Raw record files from the extractor: headerless CSV, one file per demo and record kind.

Files arrive as rows ``(path, content)``. Lines are split, cleaned and checked
with column expressions only, so the work spreads over tasks by file; valid lines
become typed rows and every rejected line is kept with its reason.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.positions import parse_position

_POS = "position"

# Columns of each record kind, in file order, with their types.
KILL_FIELDS = [
    ("demo", "string"), ("event", "string"), ("map", "string"), ("killer_id", "bigint"), ("killer_pos", _POS),
    ("weapon", "string"), ("headshot", "boolean"), ("penetrated", "int"), ("victim_id", "bigint"), ("victim_pos", _POS),
]
ROUND_FIELDS = [
    ("demo", "string"), ("event", "string"), ("map", "string"), ("round_number", "int"), ("ct_score", "int"),
    ("t_score", "int"), ("ct_survivors", "int"), ("t_survivors", "int"), ("ct_start_money", "int"),
    ("t_start_money", "int"), ("ct_equip_value", "int"), ("t_equip_value", "int"), ("ct_saved", "int"),
    ("t_saved", "int"), ("ct_walk", "double"), ("t_walk", "double"), ("ct_kills", "int"), ("t_kills", "int"),
    ("ct_deaths", "int"), ("t_deaths", "int"), ("ct_assists", "int"), ("t_assists", "int"), ("plants", "int"),
    ("defuses", "int"), ("top_fragger_id", "bigint"), ("top_fragger_kills", "int"), ("winning_faction", "string"),
    ("ct_equipment", "string"), ("t_equipment", "string"),
]
MATCH_FIELDS = [
    ("demo", "string"), ("event", "string"), ("map", "string"), ("end_time", "double"), ("client_name", "string"),
    ("network_protocol", "int"), ("protocol", "int"), ("signon_length", "int"), ("playback_time", "double"),
    ("first_round_winner", "string"), ("last_round_winner", "string"),
]

# Record kind name -> (path suffix, event tag, fields).
KINDS = {
    "kill": ("_killEvents.csv", "kill", KILL_FIELDS),
    "round": ("_roundResults.csv", "roundResults", ROUND_FIELDS),
    "match": ("_matchResults.csv", "matchEnd", MATCH_FIELDS),
}

def read_files(files: DataFrame) -> DataFrame:
    """One row per distinct file name: copies under other folders are read once, from the smallest path."""
    name = F.substring_index(F.col("path"), "/", -1)
    return files.groupBy(name.alias("_name")).agg(
        F.min("path").alias("path"), F.min_by("content", "path").alias("content")
    ).drop("_name")


def file_kind(path: Column) -> Column:
    """The record kind of a path by its suffix, or null."""
    out = F.lit(None).cast("string")
    for kind, (suffix, _, _) in KINDS.items():
        out = F.when(path.endswith(suffix), F.lit(kind)).otherwise(out)
    return out


def file_lines(files: DataFrame) -> DataFrame:
    """Non-empty lines of read files: path, kind, line_no (1-based), line and whether it was cut off."""
    read = read_files(files).withColumn("kind", file_kind(F.col("path")))
    pieces = read.select("path", "kind", F.posexplode(F.split("content", "\n", -1)).alias("pos", "raw"),
                         F.size(F.split("content", "\n", -1)).alias("n"))
    raw = F.col("raw")
    text = F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)
    # A byte-order mark may open the first line.
    text = F.when((F.col("pos") == 0) & text.startswith("\ufeff"), text.substr(F.lit(2), F.lit(1 << 30))).otherwise(text)
    cleaned = pieces.select(
        "path", "kind", (F.col("pos") + 1).cast("int").alias("line_no"), text.alias("line"),
        (F.col("pos") == F.col("n") - 1).alias("truncated"),
    )
    return cleaned.where(F.col("line") != "")


# Field syntax by type; a position is three parts 'label:number' separated by ';'.
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SYNTAX = {
    "string": "[^,]*",
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": _NUM,
    "boolean": "(?i:true|false)",
    _POS: f"[^,;:]*:{_NUM};[^,;:]*:{_NUM};[^,;:]*:{_NUM}",
}


def line_pattern(fields: list[tuple[str, str]]) -> str:
    """An anchored regular expression that a well-formed line of these fields matches."""
    return "^" + ",".join(f"({_SYNTAX[t]})" for _, t in fields) + "$"


def _csv_schema(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {'string' if t == _POS else t}" for name, t in fields)


# CSV options for lines already checked by the pattern: no quoting, and empty
# text stays an empty string.
_CSV_OPTIONS = {"quote": "\u0000", "escape": "\u0000", "nullValue": "\u0001", "emptyValue": "", "mode": "PERMISSIVE"}


def _computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column. As the only element of an exploded array it is not copied into each later use."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def checked_lines(files: DataFrame, kind: str) -> DataFrame:
    """Lines of one record kind with typed values and the first failing check, if any.

    One regular expression checks the syntax of every field at once; one CSV parse
    then types the values. Numbers out of range for their column fail as 'type'.
    Each line is parsed once, however many of its values are read or filtered on.
    """
    _, tag, fields = KINDS[kind]
    lines = file_lines(files).where(F.col("kind") == kind)
    staged = lines.select(
        "path", "line_no", "line", "truncated", F.split(F.col("line"), ",", -1).alias("_f"),
        F.col("line").rlike(line_pattern(fields)).alias("_syntax"),
    )
    parsed = _computed_once(staged, "_v", F.when(F.col("_syntax"), F.from_csv(F.col("line"), _csv_schema(fields), _CSV_OPTIONS)))

    def value(i: int, name: str, t: str) -> Column:
        if t == "string":
            # Text is copied from the split line, so empty fields stay empty strings.
            return F.when(F.col("_syntax"), F.get(F.col("_f"), i))
        return parse_position(F.col("_v")[name]) if t == _POS else F.col("_v")[name]

    values = [value(i, name, t).alias(name) for i, (name, t) in enumerate(fields)]
    typed = _computed_once(parsed, "_r", F.struct(*values)).select(
        "path", "line_no", "line", "truncated", F.size("_f").alias("_n"), F.get(F.col("_f"), 1).alias("_tag"), "_syntax", "_r.*")
    in_range = F.lit(True)
    for name, t in fields:
        if t in ("int", "bigint"):
            in_range = in_range & F.col(name).isNotNull()
        elif t == "double":
            in_range = in_range & F.coalesce(F.abs(F.col(name)) < float("inf"), F.lit(False))
        elif t == _POS:
            in_range = in_range & F.col(name)["x"].isNotNull() & F.col(name)["y"].isNotNull() & F.col(name)["z"].isNotNull()
    reason = (
        F.when(F.col("truncated"), F.lit("truncated"))
        .when(F.col("_n") != len(fields), F.lit("field_count"))
        .when(F.col("_tag") != tag, F.lit("tag"))
        .when(~F.col("_syntax") | ~in_range, F.lit("type"))
    )
    return typed.withColumn("reason", reason).drop("_n", "_tag", "_syntax", "truncated")


def load_records(files: DataFrame, kind: str) -> DataFrame:
    """Typed rows of every valid line of one record kind, in field order."""
    _, _, fields = KINDS[kind]
    return checked_lines(files, kind).where(F.col("reason").isNull()).select(*[n for n, _ in fields])


def rejected_lines(files: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Every rejected line of read files, with path, line number, text and reason.

    A file of no known kind gives one row with line 0 and reason 'unknown_kind'. ``checked`` holds the
    checked lines of all kinds, if a caller has them already.
    """
    lines = [checked_lines(files, k) for k in KINDS] if checked is None else [checked]
    parts = [part.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason") for part in lines]
    unknown = read_files(files).where(file_kind(F.col("path")).isNull() & (F.col("content") != "")).select(
        "path", F.lit(0).alias("line_no"), F.lit("").alias("line"), F.lit("unknown_kind").alias("reason")
    )
    out = unknown
    for p in parts:
        out = out.unionByName(p)
    return out


def files_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, content)`` for every file under ``folder``, one row per file.

    Paths are relative to ``folder``, so copies under different sub-folders keep
    their last path component for the copy rule.
    """
    root = folder.rstrip("/") + "/"
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    full = F.col("_metadata.file_path")
    relative = F.regexp_replace(full, r"^.*?" + re.escape(root.lstrip("/")), "")
    return files.select(relative.alias("path"), F.col("value").alias("content"))
