"""Map and clan names, and the report form of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_map(c: Column) -> Column:
    """Lower-case a map name; no trimming."""
    return F.lower(c)


def normalize_clan(c: Column) -> Column:
    """Remove every space character from a clan name; case and other characters are kept."""
    return F.replace(c, F.lit(" "), F.lit(""))


def report_value(c: Column) -> Column:
    """A value as a report prints it: doubles in Java form (50.0, 4.0445343675E7), null as 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))
