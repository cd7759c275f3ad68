"""Training conversations from reply trees, in DataFrame operations only.

A message names the message it replies to. Self-joins enumerate the path from every
leaf up to its root, doubling the distance covered each time, so that a thread of
n messages takes log2(n) joins. The branches of a tree are ranked by the mean score of
their messages, and each chosen path is formatted as one conversation, together with
the spans that training should learn from.

A turn reads ``<role>``, a line feed, the text and ``</turn>``. Backslashes and angle
brackets inside roles and texts are escaped, so no text can end a turn or open
another, and every conversation can be read back exactly.

Null texts and roles count as empty, null scores as 0. A message whose parent is
missing or itself starts a tree. Parents that form a longer ring are an error.
Repeated messages must have ids of their own; ``as_chain`` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.stored import written

#: What stands for each character that has a meaning in the template; the backslash comes first.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
END = "</turn>\n"
MAX_DOUBLINGS = 40


def escape(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def as_chain(turns: DataFrame, tree_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Linear conversations as trees of one branch: each row replies to the one before it.

    Columns: ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score`` (0). Rows
    of equal order follow each other by role and text; rows without one come first.
    """
    node = F.row_number().over(Window.partitionBy(tree_col).orderBy(order_col, "role", "text"))
    return turns.select(
        F.col(tree_col).alias("tree"), node.cast("bigint").alias("node"), "role", "text", F.lit(0.0).alias("score")
    ).withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))


def branches(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``up`` (steps above the leaf) for every message on every path."""
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = nodes.alias("n").where("parent IS NOT NULL AND parent != node").join(
        known.alias("k"), F.expr("n.tree <=> k.tree AND n.parent = k.parent"), "left_semi"
    ).select("tree", "node", F.col("parent").alias("above"))
    jumps = written(jumps, "replies")
    paths = nodes.alias("n").join(
        jumps.alias("j"), F.expr("n.tree <=> j.tree AND n.node = j.above"), "left_anti"
    ).select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("up"))
    for k in range(MAX_DOUBLINGS):
        if jumps.isEmpty():
            return paths
        further = paths.alias("p").join(jumps.alias("j"), F.expr("p.tree <=> j.tree AND p.node = j.node")).select(
            "p.tree", "leaf", F.col("above").alias("node"), (F.col("up") + (1 << k)).alias("up")
        )
        paths = written(paths.union(further), "paths")
        jumps = written(jumps.alias("a").join(
            jumps.alias("b"), F.expr("a.tree <=> b.tree AND a.above = b.node")
        ).select("a.tree", "a.node", "b.above"), "replies")
    raise ValueError("the parents of some messages form a ring")


def format_trees(messages: DataFrame, best: int = 1, learn_role: str = "assistant") -> DataFrame:
    """The ``best`` branches of each tree, one row each: ``tree``, ``leaf``, ``score``,
    ``rank``, ``formatted`` and ``loss_spans``, the places of the texts of ``learn_role``.

    Spans count in code points, ends exclusive. Equal scores rank by leaf.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    opening = F.concat(F.lit("<"), escape(role), F.lit(">\n"))
    said = messages.select(
        "tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"), (role == learn_role).alias("learn"),
        F.length(opening).alias("skip"), F.length(escape(text)).alias("size"),
        F.concat(opening, escape(text), F.lit(END)).alias("piece"),
    )
    on_path = branches(messages).alias("p").join(said.alias("s"), F.expr("p.tree <=> s.tree AND p.node = s.node")).select(
        "p.tree", "leaf", "up", "score", "learn", "skip", "size", "piece"
    )
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.col("skip")
    whole = on_path.withColumn("start", start).groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"),
        F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("k"), "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(
            F.col("learn"), F.struct("start", (F.col("start") + F.col("size")).alias("end"))
        ))).alias("loss_spans"),
    )
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    return whole.withColumn("rank", rank).where(F.col("rank") <= best).select(
        "tree", "leaf", "score", "rank", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(2)), ">\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, F.lit(">\n")) + 2)).alias("text"),
    ))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substr(formatted, (s.start + 1).cast("int"), (s.end - s.start).cast("int")))
    ), "")
