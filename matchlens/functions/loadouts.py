"""Equipment strings: each player's items joined by '-', each player closed by 'END'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def player_pieces(equipment: Column) -> Column:
    """One text piece per player: split on every 'END' and drop the piece after the last one."""
    pieces = F.split(equipment, "END", -1)
    return F.slice(pieces, 1, F.size(pieces) - 1)


def piece_items(piece: Column) -> Column:
    """The items of one player's piece, in order, repeats kept, empty tokens dropped."""
    return F.filter(F.split(piece, "-", -1), lambda t: t != F.lit(""))


def decode_loadouts(equipment: Column) -> Column:
    """``array<array<string>>``: the weapons of each player of an equipment string."""
    return F.transform(player_pieces(equipment), piece_items)


def encode_loadouts(players: Column) -> Column:
    """The equipment string of ``array<array<string>>``; the inverse of :func:`decode_loadouts`."""
    tokens = F.flatten(F.transform(players, lambda items: F.array_append(items, F.lit("END"))))
    return F.array_join(tokens, "-")


def basket(piece: Column) -> Column:
    """The sorted item set of one player's piece, for pattern mining.

    Every 'Knife' and 'Bomb' is removed from the text and the first 'Flash' becomes
    'Flash1', so 'Flash1' marks at least one flash and 'Flash' at least two.
    Repeats are dropped; a piece with nothing left is ``['empty']``.
    """
    text = F.replace(F.replace(piece, F.lit("Knife"), F.lit("")), F.lit("Bomb"), F.lit(""))
    at = F.instr(text, "Flash")
    text = F.when(
        at > 0,
        F.concat(text.substr(F.lit(1), at - 1), F.lit("Flash1"), text.substr(at + 5, F.lit(1 << 30))),
    ).otherwise(text)
    items = F.array_sort(F.array_distinct(F.filter(F.split(text, "-", -1), lambda t: t != F.lit(""))))
    return F.when(F.size(items) > 0, items).otherwise(F.array(F.lit("empty")))
