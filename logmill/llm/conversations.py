"""Training texts from reply trees, made with joins and built-in functions.

Messages name the message they answer.  Every path from a first message to one
without answers is a branch.  Self-joins find the ancestors 1, 2, 4, 8 ...
steps up together with the sum of scores on the way, so a branch of a thousand
messages takes ten rounds.  Branches of a tree are ranked by their mean score,
and the same joins, largest step first, enumerate the messages of the chosen
ones only.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts
a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can open a mark and
:func:`unescaped` restores it.  ``segments`` cuts the same string into pieces that
a model learns from (texts of the assistant) and others.

Null roles and texts count as empty.  A message whose parent is null or missing
begins a tree.  Messages that answer each other in a circle, and answers to
them, lead to no first message and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.store import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_branches(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The messages of the best ``branches`` of each tree (all of them, if None).

    ``messages`` has message_id (unique), parent_id, score and further columns.
    Returns them with branch_id (the id of the branch's last message), place
    (from 0, the first message), and branch_score.
    """
    spark = messages.sparkSession
    known = messages.select(F.col("message_id").alias("up"))
    level = messages.join(known, F.col("parent_id") == F.col("up"), "left").select(
        "message_id",
        "up",
        F.coalesce("up", "message_id").alias("top"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
        F.lit(1).cast("bigint").alias("steps"),
    )
    levels = [stored(spark, level, "replies")]
    most = levels[0].count()
    while 2 ** (len(levels) - 1) <= most and not (climbing := levels[-1].where("up IS NOT NULL")).isEmpty():
        above = levels[-1].toDF("up", "next", "higher", "more", "further")
        moved = climbing.join(above, "up").selectExpr("message_id", "next AS up", "higher AS top", "total + more AS total", "steps + further AS steps")
        levels.append(stored(spark, moved.union(levels[-1].where("up IS NULL")), "replies"))
    answered = messages.select(F.col("parent_id").alias("message_id")).where("message_id IS NOT NULL").distinct()
    ends = levels[-1].where("up IS NULL").join(answered, "message_id", "left_anti").withColumn("branch_score", F.expr("total / steps"))
    if branches is not None:
        best = Window.partitionBy("top").orderBy(F.desc("branch_score"), F.desc("steps"), "message_id")
        ends = ends.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    path = ends.selectExpr("message_id AS branch_id", "message_id", "steps - 1 AS place", "branch_score")
    for k in reversed(range(len(levels) - 1)):
        jump = levels[k].where("up IS NOT NULL").select("message_id", "up")
        higher = path.join(jump, "message_id").selectExpr("branch_id", "up AS message_id", f"place - {2**k} AS place", "branch_score")
        path = stored(spark, path.union(higher), "paths")
    return path.join(messages, "message_id")


def format_conversations(messages: DataFrame, branches: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per chosen branch: branch_id, branch_score, ``keep`` columns, formatted and segments.

    ``messages`` has message_id, parent_id, score, role and text; ``keep`` names
    columns that are the same for a whole tree.  ``segments`` is
    array<struct<text, learn>>; its texts in a row are ``formatted``.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("place", escaped(role).alias("role"), escaped(text).alias("text"), (role == "assistant").alias("learn"))
    chosen = reply_branches(messages, branches).groupBy("branch_id", "branch_score", *keep)
    turns = chosen.agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    pieces = lambda t: F.array(
        piece(F.concat(F.lit(TURN), t["role"], F.lit(TEXT)), F.lit(False)), piece(t["text"], t["learn"]), piece(F.lit(END), F.lit(False))
    )
    segments = turns.select("branch_id", "branch_score", *keep, F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role, text>>, with their original texts."""
    turns = F.split(formatted, r"<\|end\|>", -1)
    parts = lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|text\|>", 2)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(unescaped(parts(t)[0]).alias("role"), unescaped(parts(t)[1]).alias("text")),
    )
