"""Chat formatting by prefix-target expansion, in built-in functions only.

Every assistant turn becomes an example of its own. The example's text holds all turns up to that
reply, and only the reply is trainable. A turn is written as::

    <|turn|>role<|text|>text<|end|>

All control strings start with ``<|``. Inside roles and texts a backslash is put after any ``<``
that stands before ``|`` or a backslash, so no text can forge a marker and the change can be undone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.corpus import string_or_empty

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=[\\|])", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def expand_replies(
    turns: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 32,
) -> DataFrame:
    """One example per reply in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, text, trainable, is_last and the loss mask as loss_start (from 0) and
    loss_length in code points. Turns after the last reply are in no example, unless
    ``keep_unanswered`` adds one for them that is not trainable.

    A null role or text is empty. Turns without a number come last, ties are ordered by role and
    text, and a repeated row is a turn of its own. Rows without a conv_id form one conversation.
    Other columns are ignored, and no turns give no examples.

    A conversation is gathered once, which its longest example needs anyway. The expansion grows
    with the square of its length, so that is dealt out in blocks of ``examples_per_task``.
    """
    transcripts = _format_transcripts(turns, reply_role, keep_unanswered).where(
        "size(targets) > 0"
    )
    block_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(examples_per_task))
    blocks = (
        transcripts.withColumn("block", F.explode(block_starts))
        .withColumn("targets", F.slice("targets", F.col("block"), examples_per_task))
        .withColumn(
            "transcript", F.expr("left(transcript, element_at(targets, -1).end)")
        )
    )
    spread = blocks.where("block = 1").unionByName(
        blocks.where("block > 1").repartition("conv_id", "block")
    )
    return spread.select(
        "conv_id", "transcript", "all_turns", F.inline("targets")
    ).select(
        "conv_id",
        "n_turns",
        F.expr("left(transcript, end)").alias("text"),
        "trainable",
        F.expr("n_turns = all_turns").alias("is_last"),
        (F.col("end") - len(END) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
    )


def parse_turns(text: Column) -> Column:
    """The (role, text) pairs of a formatted text, unescaped."""

    def parse(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, TEXT, 1), F.lit(len(TURN) + 1))
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, re.escape(END)), ""), parse)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Audit examples against their source: per conversation, digests of what they hold and of what is trainable.

    The turns are parsed from the last example, so the examples must be made with ``keep_unanswered``.
    formatted_chars is the length of all the conversation's examples together.
    """
    parsed = examples.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.when(F.col("is_last"), parse_turns(F.col("text"))).alias("turns"),
        F.struct(
            "n_turns",
            unescape(F.expr("substr(text, loss_start + 1, loss_length)")).alias("text"),
        ).alias("loss"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _format_transcripts(
    turns: DataFrame, reply_role: str, keep_unanswered: bool
) -> DataFrame:
    """Each conversation as one formatted text, with the places at which its examples end."""
    conversation = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    so_far = conversation.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        turns.select(
            "conv_id",
            "turn",
            string_or_empty("role").alias("role"),
            string_or_empty("text").alias("text"),
        )
        .withColumns(
            {"body": escape(F.col("text")), "trainable": F.col("role") == reply_role}
        )
        .withColumn(
            "written",
            F.concat(
                F.lit(TURN), escape(F.col("role")), F.lit(TEXT), "body", F.lit(END)
            ),
        )
        .withColumns(
            {
                "n_turns": F.row_number().over(conversation),
                "end": F.sum(F.length("written")).over(so_far).cast("int"),
                "is_last": F.lead("role").over(conversation).isNull(),
                "loss_length": F.when(F.col("trainable"), F.length("body")).otherwise(
                    0
                ),
            }
        )
    )
    ends_example = F.col("trainable") | (F.col("is_last") & F.lit(keep_unanswered))
    target = F.when(
        ends_example, F.struct("n_turns", "end", "trainable", "loss_length")
    )
    return placed.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        F.sort_array(F.collect_list(target)).alias("targets"),
        F.max("n_turns").alias("all_turns"),
    )
