"""World positions: the text form ``X:<x>;Y:<y>;Z:<z>`` and radar pixels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with '.' as point, optional sign and exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def read_number(text: Column) -> Column:
    """A decimal number, or null for anything else (``NaN`` and ``''`` included)."""
    return _finite(F.when(text.rlike(_NUMBER), text.try_cast("double")))


def _part_number(part: Column) -> Column:
    after_first = F.when(F.instr(part, ":") > 0, part.substr(F.instr(part, ":") + 1, F.lit(1 << 30)))
    return read_number(after_first)


def coordinate(text: Column, i: int) -> Column:
    """Coordinate ``i`` (from 0) of a position text: the number after the first ':' of part i."""
    return _part_number(F.get(F.split(text, ";"), i))


def coordinates(text: Column) -> Column:
    """The coordinates of a position text, three at most, as an array; unreadable ones are null.

    ``text`` stands in the expression once. In a filter, where Spark computes each mention anew, this is
    far cheaper than :func:`parse_position` if the text itself is parsed from JSON.
    """
    return F.transform(F.slice(F.split(text, ";"), 1, 3), _part_number)


def parse_position(text: Column) -> Column:
    """``struct<x,y,z double>`` from a position text; unreadable parts give null coordinates.

    A null text gives a null position.
    """
    xyz = F.struct(coordinate(text, 0).alias("x"), coordinate(text, 1).alias("y"), coordinate(text, 2).alias("z"))
    return F.when(text.isNotNull(), xyz)


def format_position(pos: Column) -> Column:
    """The text form of a position struct; the inverse of :func:`parse_position`."""
    return F.when(
        pos.isNotNull(),
        F.concat(
            F.lit("X:"), F.coalesce(pos["x"].cast("string"), F.lit("")),
            F.lit(";Y:"), F.coalesce(pos["y"].cast("string"), F.lit("")),
            F.lit(";Z:"), F.coalesce(pos["z"].cast("string"), F.lit("")),
        ),
    )


def radar_x(x: Column, pos_x: Column, scale: Column) -> Column:
    """Radar pixel column of world x: ``(x - pos_x) / scale``, unrounded."""
    return F.try_divide(x - pos_x, scale)


def radar_y(y: Column, pos_y: Column, scale: Column) -> Column:
    """Radar pixel row of world y: ``(pos_y - y) / scale``, unrounded."""
    return F.try_divide(pos_y - y, scale)
