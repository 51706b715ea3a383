"""Conversations rendered as one training text each, with a parser that gives the turns back.

A turn is written ``[INST]role[/INST]text</s>``.  The parser accepts nothing else, so a
text that holds one of these control strings can't be read back as it was; such texts, and
only those, are written with a backslash inside each control string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
#: A control string, or one that already carries backslashes after its first character.
_CONTROL = r"([\[<])(\\*(?:/?INST\]|/s>))"
_ESCAPED = r"([\[<])\\(\\*(?:/?INST\]|/s>))"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def parse(formatted: Column) -> Column:
    """Read a rendered text back as an array of (role, text, written); a malformed turn is null.

    `written` is the turn's text as it stands in the rendered text, escapes included.
    """
    def turn(part: Column) -> Column:
        fields = F.split(part, r"\[/?INST\]", -1)
        well_formed = (F.size(fields) == 3) & (F.get(fields, F.lit(0)) == "")
        role, text = F.get(fields, F.lit(1)), F.get(fields, F.lit(2))
        return F.when(well_formed, F.struct(unescape(role).alias("role"), unescape(text).alias("text"), text.alias("written")))

    parts = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation and mark the assistant's texts for the loss.

    Args:
        turns: conv_id, turn, role, text, one row per turn; other columns are ignored.  Turns are put
            in order of turn, role and text, repeated rows all count, and a null role or text is empty.

    Returns:
        One row per conv_id (null being one of them): conv_id, formatted, and loss_mask, an array of
        (turn, start, length): code points of the turn's part of `formatted`, counted from 0.

    Each turn is first rendered as it is and parsed; a turn that doesn't come back identical is escaped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    back = parse(_render(F.col("role"), F.col("text")))
    same = (F.size(back) == 1) & (F.get(back, F.lit(0))["role"] == F.col("role")) & (F.get(back, F.lit(0))["text"] == F.col("text"))
    same = F.coalesce(same, F.lit(False))
    written = plain.select(
        "conv_id", "turn", "role", "text",
        F.when(same, F.col("role")).otherwise(escape("role")).alias("head"),
        F.when(same, F.col("text")).otherwise(escape("text")).alias("body"),
    )
    rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "head", "body")))
    whole = written.groupBy("conv_id").agg(rows.alias("rows"))
    spans = F.transform(
        "rows",
        lambda r, i: F.struct(
            i.alias("turn"),
            (F.length(r["head"]) + len(OPEN) + len(MIDDLE)).alias("start"),
            F.length(r["body"]).alias("length"),
            (r["role"] == "assistant").alias("learned"),
        ),
    )
    return whole.select(
        "conv_id",
        F.array_join(F.transform("rows", lambda r: _render(r["head"], r["body"])), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: s.dropFields("learned")).alias("loss_mask"),
    )


def text_under_mask(formatted: Column, loss_mask: Column) -> Column:
    """Join the unescaped texts that a loss mask covers."""
    parts = F.split(formatted, CLOSE, -1)
    return F.array_join(
        F.transform(loss_mask, lambda s: unescape(F.substring(F.get(parts, s["turn"]), s["start"] + 1, s["length"]))), ""
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return lengths and digests of what was read.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line feed after both),
    loss_chars and loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"), text_under_mask(F.col("formatted"), F.col("loss_mask")).alias("learned")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
