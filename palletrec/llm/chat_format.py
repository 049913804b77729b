"""Conversations as training text, with Spark expressions only.

The template, in which no control string can come from a text::

    <|turn|>user<|text|>first text<|end|>
    <|turn|>assistant<|text|>one text<|next|>its continuation<|end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"

#: What follows the first character of a control string: those of this template and
#: the bracketed instruction marks that many tokenizers also treat as control.
CONTROL_TAILS = r"(\|(?:turn|text|next|end)\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Breaks control strings with a backslash after their first character.

    Where backslashes already stand there, one more is added, so that
    ``unescape`` gives back any text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL_TAILS}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL_TAILS}", "$1$2$3")


def format_conversations(rows: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``pieces``.

    ``rows`` has conv_id, turn, role and text. Turns are sorted by number (null
    first; equal numbers by role, then text, so repeated rows stay side by side), and
    neighbours of one role become one message. A null role or text counts as
    empty, rows with a null conv_id form one conversation, and other columns are
    ignored. ``pieces`` cuts ``formatted`` into stretches of (text, learn): those with
    learn true are the loss mask, the texts of the role ``learn_from``.
    """
    turns = rows.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.coalesce(F.col("turn"), F.lit(-(2**63))).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    changes = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    turns = turns.withColumn("starts", changes)
    messages = F.transform(
        "starts",
        lambda start, k: F.slice(
            "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start
        ),
    )

    def piece(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def laid_out(message: Column) -> Column:
        role, no = F.get(message, F.lit(0))["role"], F.lit(False)
        texts = F.transform(
            message,
            lambda turn, k: F.array(
                piece(F.when(k == 0, "").otherwise(NEXT), no),
                piece(escape(turn["text"]), role == learn_from),
            ),
        )
        head = piece(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)), no)
        return F.concat(F.array(head), F.flatten(texts), F.array(piece(F.lit(END), no)))

    turns = turns.select("conv_id", messages.alias("messages"))
    pieces = turns.select("conv_id", F.flatten(F.transform("messages", laid_out)).alias("pieces"))
    return pieces.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, as they were."""

    def turns(message: Column) -> Column:
        parts = F.split(message, r"<\|text\|>")
        role = unescape(F.substr(F.get(parts, F.lit(0)), F.lit(len(TURN) + 1)))
        return F.transform(
            F.split(F.get(parts, F.lit(1)), r"<\|next\|>"),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda m: m != "")
    return F.flatten(F.transform(messages, turns))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations and reports, from the output alone, what it holds.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each with a line
    break after it), loss_chars and loss_sha256 (texts under the loss mask),
    and formatted_chars, to check a training set against its source.
    """
    out = format_conversations(rows).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: unescape(p["text"]))
    out = out.withColumn("learnt", F.array_join(learnt, ""))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
