"""Chat formatting with Spark expressions only.

A conversation becomes one string.  Messages are marked by control strings that
start with ``<|``; inside roles and texts a ``<`` that would start one gets a
caret (``<|`` becomes ``<^|``, ``<^|`` becomes ``<^^|``), which removes every
control string and is undone exactly by dropping one caret again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\^*)\|", r"<^$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\^(\^*)\|", r"<$1|")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted string per conversation, with its loss mask.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are sorted by number, then
    role and text, so ties and repeated rows keep a fixed order and none is lost;
    null turn numbers come first, null roles and texts are empty.  Adjacent turns
    of one role share a message, parted by a control string.  Returns ``conv_id``,
    ``formatted`` and ``segments``, the string cut into pieces of ``text`` and
    ``loss``; ``loss`` is true for the texts of ``trained_role``.  An empty table
    gives an empty result.  A conversation is gathered whole, as its string is.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    chats = chats.select("conv_id", "turns", F.transform("turns", lambda t: t["role"]).alias("roles"))
    n = F.size("turns")

    def pieces(t: Column, i: Column) -> Column:
        starts = (i == 0) | (F.get("roles", i - 1) != t["role"])
        ends = (i == n - 1) | (F.get("roles", i + 1) != t["role"])
        head = F.when(starts, F.concat(F.lit(START), escape(t["role"]), F.lit(BODY))).otherwise(F.lit(NEXT))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
                       F.struct(F.when(ends, F.lit(END)).otherwise(F.lit("")).alias("text"), F.lit(False).alias("loss")))

    return (chats.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """Turns (``role``, ``text``) read back from a formatted string."""
    def turns(message: Column) -> Column:
        head = F.split(message, r"<\|message\|>", -1)
        role = unescape(F.substring(head[0], len(START) + 1, 1 << 30))
        return F.transform(F.split(head[1], r"<\|next\|>", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    messages = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(messages, 1, F.greatest(F.size(messages) - 1, F.lit(0))), turns))


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted chats, read back from ``formatted`` and ``segments``."""
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                     lambda s: unescape(s["text"])), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
