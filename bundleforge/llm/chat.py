"""Chat transcripts as training text, proven by parsing them back.

A conversation is written as turns of ``<|turn|>role<|text|>text<|end|>``.
Each turn is parsed again; if what comes back differs from the source, or the
text holds something that reads like a control string, every ``<|`` inside it
gets a backslash (``<\\|``), and every one with backslashes one more.  Taking
one away restores the text, so the second parse always agrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: F.Column) -> F.Column:
    """Add a backslash between each ``<`` and ``|`` that only backslashes separate."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: F.Column) -> F.Column:
    """Take away the backslash that ``escape`` added."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def render(role: F.Column, text: F.Column) -> F.Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def parse(formatted: F.Column) -> F.Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, both
    null where a turn isn't well formed."""
    def fields(part: F.Column) -> F.Column:
        # Its own two control strings, and no other begins inside.
        right = (part.contains(TEXT) & part.endswith(END)
                 & (F.length(part) - F.length(F.replace(part, F.lit("<|"), F.lit(""))) == 4))
        end = F.length(part) - len(END)
        role = F.substring_index(part, TEXT, 1)
        text = F.substring(part, F.length(role) + len(TEXT) + 1, end - F.length(role) - len(TEXT))
        return F.struct(F.when(right, unescape(role)).alias("role"), F.when(right, unescape(text)).alias("text"))

    parts = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), fields)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted``, ``loss_spans`` and ``exact``.

    ``loss_spans`` are the places of the texts of ``learned_role`` in the UTF-8
    bytes of ``formatted`` (``start`` from 0, ``length``), in order.  ``exact`` says
    that parsing ``formatted`` gives the source turns.  Turns come in the order
    of ``turn_col``, nulls first; equal ones by role, then text.  Null roles and
    texts count as empty, repeated rows stay, and rows without a conversation
    id are one conversation.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    source = F.array(F.struct(F.col("role"), F.col("text")))
    same = parse(render(F.col("role"), F.col("text"))) == source
    rows = (rows.withColumn("same", F.coalesce(same, F.lit(False)))
            .withColumn("shown_role", F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role"))))
            .withColumn("shown_text", F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))))
            .withColumn("shown", render(F.col("shown_role"), F.col("shown_text"))))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    placed = rows.select(
        "conv", "role", "text", "shown", F.row_number().over(order).alias("pos"),
        (F.sum(F.octet_length("shown").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
         - F.octet_length("shown_text") - len(END)).alias("start"),
        F.octet_length("shown_text").cast("long").alias("length"))
    whole = placed.groupBy("conv").agg(F.array_sort(F.collect_list(
        F.struct("pos", "role", "text", "shown", "start", "length"))).alias("turns"))
    learned = F.filter("turns", lambda t: t["role"] == learned_role)
    done = whole.select(
        "conv", F.array_join(F.col("turns.shown"), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"))
    return done.select(F.col("conv").alias(conv_col), "formatted", "loss_spans",
                       F.coalesce(parse(F.col("formatted")) == F.col("source"), F.lit(False)).alias("exact"))


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What formatted conversations say, read back from their text: ``conv_col``, ``n_turns``,
    ``turns_sha256`` (role, line feed, text and line feed of each turn), ``loss_chars`` and
    ``loss_sha256`` (the unescaped text under the loss mask), ``formatted_chars`` and ``exact``."""
    data = F.col("formatted").cast("binary")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string"))), "")
    read = formatted.select(conv_col, "exact", F.length("formatted").cast("long").alias("formatted_chars"),
                            parse(F.col("formatted")).alias("turns"), learned.alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(conv_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars", "exact")
