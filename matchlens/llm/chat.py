"""Format conversations for training from a declarative template.

A template names, for each role, the marks around its text, whether the text counts for the
loss, and the roles that may follow. From it come a finite-state machine that checks the order
of turns, and an expression that lays a conversation out as segments: ``(text, loss)`` pairs whose
texts, put together, are the formatted conversation.

A control string inside a text could pass for a mark. So in texts every character that can begin
a mark is followed by a backslash, as is every backslash; no mark can then begin inside a text, and
removing those backslashes gives the text back. ``read_turns`` does so.

Everything is DataFrame expressions. Defined results: null texts are empty; a role that the
template lacks is laid out under its own name, never counts for the loss, and makes the order
invalid; equal turn numbers go by role and text; rows without a conv_id form one conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """How a role is laid out and which roles may follow it. Both marks begin with ``<`` or ``[``."""

    opens: str
    closes: str
    loss: bool
    then: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    roles: dict[str, Role]
    starts_with: tuple[str, ...]
    ends_with: tuple[str, ...]
    #: Marks around the name of a role that isn't listed; its text is closed by ``other_closes``.
    other_opens: tuple[str, str] = ("<|role|>", "<|text|>")
    other_closes: str = "<|end|>"


INSTRUCTIONS = Template(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", False, ("user",)),
        "user": Role("[INST]", "[/INST]", False, ("assistant",)),
        "assistant": Role("<s>", "</s>", True, ("user",)),
    },
    starts_with=("system", "user"),
    ends_with=("assistant",),
)

SPECIAL = r"([<\[\\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, SPECIAL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, SPECIAL + r"\\", "$1")


def _quoted(mark: str) -> str:
    return r"\Q" + mark + r"\E"


def _segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _turn_segments(template: Template, turn: Column) -> Column:
    text = escape(turn["text"])
    other = F.concat(F.lit(template.other_opens[0]), escape(turn["role"]), F.lit(template.other_opens[1]))
    laid_out = F.array(_segment(other, False), _segment(text, False), _segment(F.lit(template.other_closes), False))
    for name, role in template.roles.items():
        own = F.array(_segment(F.lit(role.opens), False), _segment(text, role.loss), _segment(F.lit(role.closes), False))
        laid_out = F.when(turn["role"] == name, own).otherwise(laid_out)
    return laid_out


def _order_fault(template: Template, turns: Column) -> Column:
    """The first turn (from 0) that the state machine refuses; the number of turns if it may not end there; else null."""
    moves = [("", to) for to in template.starts_with]
    moves += [(name, to) for name, role in template.roles.items() for to in role.then]
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, b in moves])
    n = F.size(turns)

    def refused(turn: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit("")).otherwise(F.get(turns, i - 1)["role"])
        return F.when(~F.array_contains(allowed, F.concat(before, F.lit("\n"), turn["role"])), i)

    first = F.array_min(F.transform(turns, refused))
    return F.coalesce(first, F.when(~F.get(turns, n - 1)["role"].isin(*template.ends_with), n))


def format_conversations(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row for each conversation: conv_id, ``segments`` of (text, loss), and ``fault`` in the order of turns."""
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = F.col("turns")
    return (
        conversations.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform(turns, lambda t: _turn_segments(template, t))).alias("segments"),
            _order_fault(template, turns).alias("fault"),
        )
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_texts(segments: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))


def read_turns(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns of a formatted conversation as (role, text), from its marks alone."""
    opens = [_quoted(role.opens) for role in template.roles.values()]
    named = _quoted(template.other_opens[0]) + r".*?" + _quoted(template.other_opens[1])
    closes = [_quoted(role.closes) for role in template.roles.values()] + [_quoted(template.other_closes)]
    turn = F.lit(f"(?s)({'|'.join([*opens, named])})(.*?)(?:{'|'.join(closes)})")
    name_of = F.create_map(*[F.lit(x) for name, role in template.roles.items() for x in (role.opens, name)])
    a, b = map(len, template.other_opens)

    def read(mark: Column, text: Column) -> Column:
        other = F.substring(mark, F.lit(a + 1), F.length(mark) - (a + b))
        return F.struct(F.coalesce(F.element_at(name_of, mark), unescape(other)).alias("role"), unescape(text).alias("text"))

    return F.zip_with(
        F.regexp_extract_all(formatted, turn, F.lit(1)), F.regexp_extract_all(formatted, turn, F.lit(2)), read
    )


def conversation_digests(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Lengths and SHA-256 digests of what the formatted conversations hold, read back from them."""
    text = formatted.select("conv_id", "segments", "fault", formatted_text(F.col("segments")).alias("formatted"))
    read = text.withColumn("turns", read_turns(F.col("formatted"), template)).withColumn(
        "loss_text", F.array_join(loss_texts(F.col("segments")), "")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.col("fault").cast("long").alias("order_fault"),
    )
