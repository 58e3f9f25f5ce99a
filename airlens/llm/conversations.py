"""Chat formatting of reply trees.

Messages of a discussion form trees: every reply names the message it answers.
A training example is one path from the first message to a last reply. The job
has three steps, all of them DataFrame operations on the JVM:

1. ``reply_paths`` joins the table of replies with itself. Each round doubles
   the distance that a link spans, so a path of ``n`` messages takes about
   ``log2(n)`` rounds. Only message numbers are joined, never texts.
2. The paths of a tree are ranked by the mean score of their messages, and the
   best are kept.
3. Each kept path becomes one string. The texts are shuffled once, by tree.

Template: ``<|start|>role<|message|>text<|end|>`` and a line break per message.
Control strings start with ``<|``. Where a text or role has ``<|`` itself, a
backslash goes between the two characters (and one more where backslashes stand
there already), so a text can never end its turn and is read back exactly.

``loss_spans`` marks what a model should learn to write: the assistant's texts,
as places in the UTF-8 bytes of the formatted string.

Defined results: a null text or role is empty; a null score counts as 0; a reply
to an unknown message starts a tree of its own; replies that answer each other in
a ring lead to no first message and are on no path; of messages with one id the
first by role and text stands; an empty table gives no rows. One conversation is
one row, so its texts must fit in a row of Spark (2 GB).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.common import materialise

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>\n"
LEARNED_ROLES = ("assistant",)


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every ``<|``; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(nodes: DataFrame) -> DataFrame:
    """``(tree, leaf, score, path)`` of every path from a first message to a last reply.

    ``nodes`` holds ``tree``, the message's number ``node``, the number ``parent``
    of the message that it answers (null for a first message) and ``score``.
    ``path`` lists message numbers, first message first.
    """
    nodes = materialise(nodes)
    parents = nodes.where(F.col("parent").isNotNull())
    links = parents.select("tree", "node", F.col("parent").alias("to"))
    answered = links.select("tree", F.col("to").alias("node")).distinct()
    paths = (
        _on_keys(nodes, answered, ["tree", "node"], "left_anti")
        .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back"))
    )
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    span = 1
    while span < longest and not links.isEmpty():
        further = _on_keys(paths, links, ["tree", "node"]).select(
            "tree", "leaf", F.col("to").alias("node"), (F.col("back") + span).alias("back")
        )
        ahead = links.select("tree", F.col("node").alias("to"), F.col("to").alias("beyond"))
        paths = materialise(paths.unionByName(further))
        links = materialise(
            _on_keys(links, ahead, ["tree", "to"]).select("tree", "node", F.col("beyond").alias("to"))
        )
        span *= 2
    step = F.struct((-F.col("back")).alias("at"), "node")
    return (
        _on_keys(paths, nodes.select("tree", "node", "parent", "score"), ["tree", "node"])
        .groupBy("tree", "leaf")
        .agg(
            F.avg(F.coalesce(F.col("score"), F.lit(0.0))).alias("score"),
            F.sort_array(F.collect_list(step))["node"].alias("path"),
            F.bool_or(F.col("parent").isNull()).alias("rooted"),
        )
        .where("rooted")
        .drop("rooted")
    )


def _on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where nulls match nulls; the keys of ``left`` stay."""
    renamed = right.select(*[F.col(c).alias(f"_{c}" if c in keys else c) for c in right.columns])
    matches = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    condition = matches[0]
    for match in matches[1:]:
        condition = condition & match
    shared = [c for c in renamed.columns if c in left.columns]
    joined = left.join(renamed.drop(*shared), condition, how)
    return joined.drop(*[f"_{k}" for k in keys])


def format_paths(
    messages: DataFrame, paths: DataFrame, branches: int, learned_roles: Sequence[str] = LEARNED_ROLES
) -> DataFrame:
    """One formatted conversation per kept path.

    ``messages`` holds one row per ``tree`` with the array ``said`` of ``(role,
    text)`` in the order of the message numbers. Returns ``tree``, ``branch``
    (1 for the best score), ``score``, ``n_turns``, ``text`` and ``loss_spans``.
    """
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    kept = (
        paths.withColumn("branch", F.row_number().over(best))
        .where(F.col("branch") <= branches)
        .groupBy("tree")
        .agg(F.sort_array(F.collect_list(F.struct("branch", "score", "path"))).alias("kept"))
    )
    said = F.col("said")

    def turn(node: Column) -> Column:
        message = F.get(said, node)
        return F.struct(
            F.concat(F.lit(START), escaped(message["role"]), F.lit(MESSAGE)).alias("head"),
            escaped(message["text"]).alias("body"),
            F.coalesce(message["role"].isin(*learned_roles), F.lit(False)).alias("learned"),
        )

    turns = (
        _on_keys(messages, kept, ["tree"])
        .select(
            "tree",
            F.explode(
                F.transform("kept", lambda k: F.struct(
                    k["branch"].alias("branch"), k["score"].alias("score"), F.transform(k["path"], turn).alias("turns")
                ))
            ).alias("b"),
        )
        .select("tree", "b.*")
    )
    nothing = F.struct(
        F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")
    )

    def add_span(seen: Column, t: Column) -> Column:
        start = seen["at"] + F.octet_length(t["head"])
        length = F.octet_length(t["body"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(t["learned"], F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"),
        )

    return turns.select(
        "tree",
        "branch",
        "score",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", nothing, add_span, lambda seen: seen["spans"]).alias("loss_spans"),
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    *,
    tree: str = "tree_id",
    message: str = "message_id",
    parent: str = "parent_id",
    role: str = "role",
    text: str = "text",
    score: str | None = "score",
) -> DataFrame:
    """The ``branches`` best-scored paths of every reply tree, each as one conversation."""
    rows = messages.select(
        F.col(tree).alias("tree"), F.col(message).alias("message"), F.col(parent).alias("answers"),
        F.col(role).alias("role"), F.col(text).alias("text"),
        (F.col(score) if score else F.lit(None)).cast("double").alias("score"),
    )
    numbered = (
        rows.groupBy("tree", "message")
        .agg(F.min("answers").alias("answers"), F.max("score").alias("score"))
        .withColumn("node", F.row_number().over(Window.partitionBy("tree").orderBy("message")) - 1)
    )
    known = numbered.select(F.col("tree").alias("in_tree"), "message", F.col("node").alias("parent"))
    asked = numbered.select("tree", "node", "answers", "score")
    matches = F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("answers") == F.col("message"))
    nodes = asked.join(known, matches, "left").select("tree", "node", "parent", "score")
    sorted_rows = F.sort_array(F.collect_list(F.struct("message", "role", "text")))
    said = rows.groupBy("tree").agg(sorted_rows.alias("all")).select(
        "tree",
        F.filter(
            "all", lambda m, i: (i == 0) | ~m["message"].eqNullSafe(F.get(F.col("all"), i - 1)["message"])
        ).alias("said"),
    )
    return format_paths(said, reply_paths(nodes), branches)


def format_threads(
    turns: DataFrame, *, thread: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every conversation without branches, where each turn answers the one before.

    Turns go by ``order`` (nulls last), then role and text; a repeated row is a turn of its own.
    """
    rows = turns.select(
        F.col(thread).alias("tree"), F.col(order).alias("at"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    nodes = (
        rows.groupBy("tree").count()
        .select("tree", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("node"))
        .select("tree", "node", F.when(F.col("node") > 0, F.col("node") - 1).alias("parent"),
                F.lit(0.0).alias("score"))
    )
    in_order = F.struct(F.col("at").isNull().alias("last"), "at", "role", "text")
    said = rows.groupBy("tree").agg(F.sort_array(F.collect_list(in_order)).alias("said"))
    return format_paths(said, reply_paths(nodes), branches=1)


def read_back(conversations: DataFrame) -> DataFrame:
    """Adds what the formatted strings say: ``turns`` of ``(role, text)`` and the texts ``learned``."""
    parts = F.split("text", r"<\|end\|>\n")

    def turn(part: Column) -> Column:
        role_text = F.split(part, r"<\|message\|>")
        role = F.substring(F.get(role_text, F.lit(0)), len(START) + 1, 2**31 - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.get(role_text, F.lit(1))).alias("text"))

    # The bytes go through a one-element array so that they are made once, not once per span.
    learned = F.flatten(
        F.transform(
            F.array(F.col("text").cast("binary")),
            lambda whole: F.transform(
                "loss_spans",
                lambda s: unescaped(
                    F.substring(whole, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string")
                ),
            ),
        )
    )
    return conversations.withColumns(
        {"turns": F.transform(F.slice(parts, 1, F.size(parts) - 1), turn), "learned": learned}
    )
