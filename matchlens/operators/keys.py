"""Keys as numbers: rows known by one hash, and rows of other keys dropped before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bits that keys are marked in. They make at most 2^20 rows of 64 bits, however many keys there are.
KEY_BITS = 26


def _parts(value: Column, kind: T.DataType) -> Iterator[Column]:
    # Hashes skip nulls, so where they stand is hashed too.
    yield value.isNull()
    if isinstance(kind, T.StructType):
        for field in kind:
            yield from _parts(value[field.name], field.dataType)
    else:
        yield value
        if isinstance(kind, T.ArrayType):
            yield F.transform(value, lambda x: x.isNull())


def row_code(rows: DataFrame) -> Column:
    """A 64-bit hash of a whole row: equal rows have equal codes, nulls included."""
    return F.xxhash64(*[part for field in rows.schema for part in _parts(F.col(field.name), field.dataType)])


def likely_among(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose columns ``on`` are those of some row of ``keys``, and few others.

    Each key marks one bit of a table of bounded size, which goes to all tasks. A join on the same columns
    then shuffles little more than the rows it needs.
    """
    spot = F.shiftrightunsigned(F.xxhash64(*on), 64 - KEY_BITS)
    marked = keys.select(spot.alias("_spot")).groupBy(F.shiftright("_spot", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_spot & 63 as int)))").alias("_bits"))
    placed = rows.withColumn("_spot", spot).withColumn("_word", F.shiftright("_spot", 6))
    found = placed.join(F.broadcast(marked), "_word").where(F.expr("getbit(_bits, cast(_spot & 63 as int)) = 1"))
    return found.select(*rows.columns)
