"""Formatting conversations as chat-template text with a loss mask, in Spark expressions only.

A conversation's turns are collected as structs and sorted. Adjacent turns of
one role are merged into a block, whose texts stand between one role header
and one end mark:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Control strings inside roles and texts are escaped, so the formatted text can
be read back turn by turn without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE_BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|im_nl|>"


def escaped(text: Column) -> Column:
    r"""``text`` without ``<|``: every ``<``, any backslashes, ``|`` gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns as an array of (turn, role, text) in order of ``turn``.

    NULL turns come first; turns with the same number follow by role and text,
    and repeated rows are turns of their own. A NULL role or text is empty. Rows
    without a conv_id belong to no conversation and are left out.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return (conversations.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns")))


def merged_turns(turns: Column) -> Column:
    """Blocks of adjacent turns of one role, as an array of (role, texts)."""
    def role(i: Column) -> Column:
        return F.get(turns, i).getField("role")

    starts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    ends = F.concat(F.slice(starts, F.lit(2), F.size(turns)), F.array(F.size(turns)))
    return F.zip_with(starts, ends, lambda start, end: F.struct(
        role(start).alias("role"),
        F.transform(F.slice(turns, start + 1, end - start), lambda t: t.getField("text")).alias("texts")))


def template_segments(blocks: Column, trained_role: str) -> Column:
    """The pieces of the formatted text in order, as an array of (text, loss); only texts of one role carry loss."""
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block_segments(block: Column) -> Column:
        role, no = block.getField("role"), F.lit(False)
        header = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
        texts = F.transform(block.getField("texts"), lambda text, i: F.array(
            segment(F.when(i == 0, header).otherwise(F.lit(SEPARATOR)), no),
            segment(escaped(text), role == trained_role)))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), no)))

    return F.flatten(F.transform(blocks, block_segments))


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Conversations in the chat template: (conv_id, formatted, segments).

    ``conversations`` has one row per turn (conv_id, turn, role, text); see
    ``ordered_turns`` for NULLs, ties and repeated rows. ``segments`` parts
    ``formatted`` into (text, loss) pieces. A trainer encodes them one by one and
    computes its loss on those with ``loss``: the texts of ``trained_role``,
    without any mark of the template. A conversation is one row, so its text must
    fit in one, which Spark limits to 2 GB.
    """
    turns = ordered_turns(conversations)
    segments = turns.select("conv_id", template_segments(merged_turns(F.col("turns")), trained_role).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def formatted_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds, as an array of (role, text)."""
    def block_turns(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = unescaped(F.replace(F.substring(header, F.lit(len(START) + 1), F.length(header)),
                                   F.lit(LINE_BREAK), F.lit("\n")))
        texts = F.split(F.substring(block, F.length(header) + 2, F.length(block)), r"<\|im_sep\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), block_turns))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from them.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, n_blocks): ``turns_sha256`` covers role, line break, text,
    line break of each turn; the loss columns cover the text that carries loss,
    unescaped. Lengths are in characters.
    """
    learned = F.transform(F.filter("segments", lambda s: s.getField("loss")), lambda s: unescaped(s.getField("text")))
    read = format_conversations(conversations).select(
        "conv_id", "formatted", formatted_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t.getField("role"), F.lit("\n"), t.getField("text"), F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.regexp_count("formatted", F.lit(r"<\|im_start\|>")).cast("long").alias("n_blocks"))
