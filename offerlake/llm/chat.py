"""Turning trees of chat messages into training conversations.

Messages reply to earlier messages, so a conversation is a tree. Its branches are the
paths from the root to each leaf. The jobs here score the branches, choose the best ones and
format each as one text in which every turn is marked.

Paths are found by self-joins that double their reach: from the parent of every message
to its ancestor 2, 4, 8, ... steps up. A branch of a thousand turns takes ten joins. Texts
are only joined to the chosen branches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.storage import stored


@dataclass(frozen=True)
class Template:
    """Marks around a turn: ``start`` role line-feed text ``end`` line-feed.

    Wherever one of ``controls`` occurs in a text, a backslash after its first character breaks
    it; backslashes are doubled. Removing one backslash before each character undoes both.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                                 "<<SYS>>", "<</SYS>>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        marks = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in (self.start, self.end, *self.controls))
        return F.regexp_replace(text, rf"(\\|{marks})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def head(self, role: Column) -> Column:
        """The mark that opens a turn; unusual characters of the role are percent-encoded."""
        return F.concat(F.lit(self.start), F.url_encode(role), F.lit("\n"))

    def tail(self) -> str:
        return self.end + "\n"


def _messages(rows: DataFrame, conv: str, message: str, parent: str, score: str, role: str, text: str) -> DataFrame:
    """One row per message: its key, its parent's key or null, and its content. Keys are
    structs, so that null ids compare like other values."""
    all_rows = rows.select(
        F.struct(F.col(conv).alias("conv"), F.col(message).alias("message")).alias("node"),
        F.struct(
            F.when(F.col(parent).isNotNull(), F.struct(F.col(conv).alias("conv"), F.col(parent).alias("message"))).alias("up"),
            F.coalesce(F.col(score), F.lit(0)).cast("double").alias("score"),
            F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("m"),
    )
    return all_rows.groupBy("node").agg(F.min("m").alias("m")).select("node", "m.*")


def _jumps(messages: DataFrame, nodes: int) -> tuple[DataFrame, list[DataFrame]]:
    """Score and length of the path from each message to its root, and for each k the
    ancestors 2**k steps up."""
    links = messages.select("node", F.col("up").alias("to"), F.col("score").alias("gain"), F.lit(1).alias("turns"))
    known = messages.select(F.col("node").alias("to"), F.lit(True).alias("known"))
    steps = []
    step = stored(links.join(known, "to", "left").select(
        "node", F.when(F.col("known"), F.col("to")).alias("to"), "gain", "turns"), "reply_paths", nodes)
    while not (open_ := step.where(F.col("to").isNotNull())).isEmpty() and 2 ** len(steps) <= nodes:
        steps.append(open_.select("node", "to"))
        above = step.select(F.col("node").alias("to"), F.col("to").alias("next"), F.col("gain").alias("gain2"),
                            F.col("turns").alias("turns2"))
        further = open_.join(above, "to").select(
            "node", F.col("next").alias("to"), (F.col("gain") + F.col("gain2")).alias("gain"),
            (F.col("turns") + F.col("turns2")).alias("turns"))
        step = stored(further.unionByName(step.where(F.col("to").isNull())), "reply_paths", nodes)
    return step.where(F.col("to").isNull()).drop("to"), steps


def format_conversations(rows: DataFrame, conv: str = "conv_id", message: str = "message_id",
                         parent: str = "parent_id", score: str = "score", role: str = "role", text: str = "text",
                         branches: int = 1, template: Template = Template()) -> DataFrame:
    """The best ``branches`` reply paths of each conversation, each as one text.

    Branches rank by the sum of their messages' scores, then by length, then by the id of
    their last message. Returns ``conv``, branch (from 1), score, n_turns, formatted, and loss: the
    (start, chars) spans of the texts to train on, counted in characters from 0.

    Null scores count 0; null roles and texts are empty. A parent that does not exist makes
    its reply a root. Of messages with the same id in one conversation, the least by
    (parent, score, role, text) is taken. Messages that reply to each other in a circle have
    no root and are left out. Other columns are ignored.
    """
    messages = stored(_messages(rows, conv, message, parent, score, role, text), "messages")
    nodes = messages.count()
    paths, steps = _jumps(messages, nodes)
    replied = messages.select(F.col("up").alias("node")).where(F.col("node").isNotNull()).distinct()
    best = Window.partitionBy("node.conv").orderBy(F.desc("gain"), F.desc("turns"), "node.message")
    chosen = paths.join(replied, "node", "left_anti").withColumn("branch", F.row_number().over(best)).where(
        F.col("branch") <= branches)

    on_path = stored(chosen.select("node", "branch", F.col("gain").alias("total"), F.col("turns").alias("pos")), "branches", nodes)
    for k, step in enumerate(steps):
        up = on_path.join(step, "node").select(F.col("to").alias("node"), "branch", "total", (F.col("pos") - 2 ** k).alias("pos"))
        on_path = stored(on_path.unionByName(up), "branches", nodes * branches)

    body = template.escape(F.col("text"))
    turns = on_path.join(messages, "node").select(
        "node.conv", "branch", "total", "pos", F.col("role").isin(*template.trained_roles).alias("trained"),
        template.head(F.col("role")).alias("head"), body.alias("body"))
    in_order = Window.partitionBy("conv", "branch").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    tail = template.tail()
    offset = F.coalesce(F.sum(F.length("head") + F.length("body") + len(tail)).over(in_order), F.lit(0)) + F.length("head")
    placed = turns.withColumn("start", offset)
    piece = F.struct("pos", F.concat("head", "body", F.lit(tail)).alias("piece"), "trained", "start",
                     F.length("body").cast("long").alias("chars"))
    return placed.groupBy("conv", "branch").agg(
        F.first("total").alias("score"), F.array_sort(F.collect_list(piece)).alias("turns")
    ).select(
        F.col("conv").alias(conv), "branch", "score", F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"], t["chars"])).alias("loss"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) turns of a formatted conversation, as they were."""
    parts = F.slice(F.split(formatted, re.escape(template.start)), 2, 1 << 30)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.length(role) + 2
        text = F.substr(part, start, F.length(part) - start + 1 - len(template.tail()))
        return F.struct(F.url_decode(role).alias("role"), template.unescape(text).alias("text"))

    return F.transform(parts, turn)


def read_loss(formatted: Column, loss: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, as it was, nothing between its parts."""
    return F.array_join(F.transform(loss, lambda s: template.unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["chars"].cast("int")))), "")
