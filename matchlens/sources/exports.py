"""Record text in the extractor's CSV formats, and writers for record tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.positions import format_position
from matchlens.session import new_output_path
from matchlens.sources.files import name_partition_files
from matchlens.sources.record_files import KINDS


def csv_field(c: Column, kind: str) -> Column:
    """One field as text: booleans as True/False, positions as X:..;Y:..;Z:.., null as ''.

    A field holding ',', '"' or a line break is quoted, with inner quotes doubled.
    """
    if kind == "boolean":
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif kind == "position":
        text = format_position(c)
    else:
        text = c.cast("string")
    text = F.coalesce(text, F.lit(""))
    needs_quotes = text.rlike('[,"\\r\\n]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def record_lines(records: DataFrame, kind: str) -> DataFrame:
    """``(demo, [seq,] line)``: each record as one line of its kind's CSV format, fields in file order."""
    _, tag, fields = KINDS[kind]
    cols = []
    for name, t in fields:
        cols.append(F.lit(tag) if name == "event" else csv_field(F.col(name), t))
    keep = ["seq"] if "seq" in records.columns else []
    return records.select("demo", *keep, F.concat_ws(",", *cols).alias("line"))


def write_per_demo(spark: SparkSession, lines: DataFrame, out: str, suffix: str, order: str | None = None) -> int:
    """Write ``(demo, line)`` rows as one headerless UTF-8 file per demo named ``<demo><suffix>``.

    Rows are hash-partitioned by demo so each demo's lines land in one file.
    """
    staged = new_output_path(spark, "staged-lines")
    keyed = lines.withColumn("_demo", F.col("demo")).repartition("_demo")
    keyed = keyed.sortWithinPartitions("_demo", *( [order] if order else []))
    keyed.select("_demo", "line").write.mode("overwrite").partitionBy("_demo").text(staged)
    return name_partition_files(spark, staged, out, "_demo", suffix)
