"""Chat formatting of reply trees, in Spark SQL expressions only.

Messages name the message they reply to.  Self-joins that double their reach
each time give every message its distance from the root and the score of its
path; the best branches of each tree are then walked back to the root the same
way, and each becomes one conversation in a training template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrollup.llm.common import staged

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` with a backslash inside everything that common templates use as a
    control string (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) and before each backslash."""
    return F.regexp_replace(text, r"\\|(?<=<)[|/s]|(?<=\[)[/I]", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_chain(turns: DataFrame) -> DataFrame:
    """Messages for a linear table (conv_id, turn, role, text), each replying to the row before.

    Rows with equal or null turns keep a fixed order: nulls first, then by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.select("conv_id", "message_id", parent.alias("parent_id"), "role", "text",
                           F.lit(0.0).alias("score"))


def _ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message's depth and path score, and its ancestors 1, 2, 4, ... steps up."""
    null = F.lit(None).cast("bigint")
    reached = staged(messages.select(
        "conv_id", "message_id", F.when(F.col("parent_id") != F.col("message_id"), F.col("parent_id")).alias("up"),
        F.lit(1).cast("long").alias("depth"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total")), "replies")
    steps = []
    limit = max(1, reached.count()).bit_length() + 1
    while len(steps) < limit and reached.where("up IS NOT NULL").limit(1).count():
        steps.append(reached.where("up IS NOT NULL").select("conv_id", "message_id", "up"))
        above = reached.select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"), F.col("up").alias("up2"),
                               F.col("depth").alias("d"), F.col("total").alias("t"))
        open_, rooted = reached.where("up IS NOT NULL"), reached.where("up IS NULL")
        joined = open_.join(above, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("up") == F.col("m")), "left")
        reached = staged(joined.select(
            "conv_id", "message_id", F.coalesce("up2", null).alias("up"),
            (F.col("depth") + F.coalesce("d", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("t", F.lit(0.0))).alias("total")).union(rooted), "replies")
    return reached.where("up IS NULL"), steps


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree, one row per message.

    ``messages`` has conv_id, message_id (unique in its tree), parent_id and
    score.  A path's score is the mean over its messages (null counts as 0);
    ties go to the smaller leaf id.  Returns conv_id, leaf_id, message_id and
    position (1 at the root).  A message whose parent is missing is a root;
    messages that reply to each other in a circle have no root and are left out.
    """
    rooted, steps = _ancestors(messages)
    parents = messages.select(F.col("conv_id").alias("c"), F.col("parent_id").alias("m")).where(
        "m IS NOT NULL").distinct()
    leaves = rooted.join(parents, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message_id") == F.col("m")),
                         "left_anti")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(
        (F.col("total") / F.col("depth")).desc(), "message_id"))
    path = (leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
            .select("conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.col("depth").alias("position")))
    for i, step in reversed(list(enumerate(steps))):
        up = step.select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"), "up")
        both = path.join(up, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message_id") == F.col("m"))
                         & (F.col("position") > 2 ** i), "left")
        here = F.struct("message_id", "position")
        there = F.struct(F.col("up").alias("message_id"), (F.col("position") - 2 ** i).alias("position"))
        path = both.select("conv_id", "leaf_id", F.explode(
            F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("at")).select(
            "conv_id", "leaf_id", "at.message_id", "at.position")
    return path


def format_conversations(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen path of each reply tree.

    Returns conv_id, leaf_id and ``segments``: the formatted text cut where the
    loss mask changes, with ``trained`` true on the texts of ``trained_role``.
    Null roles and texts are empty.  See :func:`best_paths` for the choice.
    """
    stored = staged(messages.select("conv_id", "message_id", "parent_id", "role", "text", "score"), "messages")
    path = best_paths(stored, branches)
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    words = stored.select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"),
                          F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"),
                          F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"))

    def segment(part: Column, trained: bool) -> Column:
        return F.struct(part.alias("text"), F.lit(trained).alias("trained"))

    parts = F.when(F.col("trained"), F.array(
        segment(F.col("head"), False), segment(F.col("body"), True), segment(F.lit(END), False))).otherwise(
        F.array(segment(F.concat("head", "body", F.lit(END)), False)))
    joined = path.join(words, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message_id") == F.col("m")))
    turns = F.array_sort(F.collect_list(F.struct("position", parts.alias("parts"))))
    return joined.groupBy("conv_id", "leaf_id").agg(
        F.flatten(F.transform(turns, lambda t: t["parts"])).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, each as its role, a line feed, its text and a line feed."""
    plain = F.replace(formatted, F.lit(TURN), F.lit(""))
    for marker in (TEXT, END):
        plain = F.replace(plain, F.lit(marker), F.lit("\n"))
    return unescape(plain)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests, read back from the formatted conversations of a linear
    table (conv_id, turn, role, text)."""
    formatted = format_conversations(reply_chain(turns)).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("loss"))
    n_turns = (F.length("formatted") - F.length(F.replace("formatted", F.lit(TURN), F.lit("")))) / len(TURN)
    return formatted.select(
        "conv_id", n_turns.cast("long").alias("n_turns"), F.sha2(read_turns(F.col("formatted")), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
