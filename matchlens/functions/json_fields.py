"""Strictly typed reads of JSON fields held as variants.

A stored field converts only when its JSON type fits the target: integers for
``int``/``bigint``, any number for ``double``, ``true``/``false`` for ``boolean``
and strings for ``string``. A numeric string such as ``"9000"`` never becomes a
number, and a number never becomes a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = "BIGINT"


def typed(v: Column, spark_type: str) -> Column:
    """Convert variant ``v`` to ``spark_type`` when its JSON type fits, else null."""
    kind = F.schema_of_variant(v)
    if spark_type in ("int", "bigint"):
        ok = kind == F.lit(_INTEGRAL)
    elif spark_type == "double":
        ok = kind.isin(_INTEGRAL, "DOUBLE") | kind.startswith("DECIMAL")
    elif spark_type == "boolean":
        ok = kind == F.lit("BOOLEAN")
    elif spark_type == "string":
        ok = kind == F.lit("STRING")
    else:
        raise ValueError(f"unsupported type {spark_type}")
    return F.when(ok, F.try_variant_get(v, "$", spark_type))
