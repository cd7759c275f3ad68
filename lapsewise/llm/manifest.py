"""A hash tree over a dataset, with a proof for every row that it belongs to the whole.

Rows are leaves of their group's tree in the order of their ids, and the group's roots, in
the order of the groups, are leaves of one more tree. While more than one node is left,
every ``FANOUT`` neighbours become the hash of them all; a last run may be shorter.

Leaves are kept in blocks that are whole subtrees. Blocks then trade the roots of what they
cover in rounds: in round ``r`` the blocks that differ only in the ``r``-th digit of their
number, counted in ``FANOUT``, meet, and each works out the parent for itself. So every block
learns the neighbours at each level on the way up, which its rows' proofs need, and nothing
has to be sent down again. A round is one shuffle, and no group in it has more than
``FANOUT`` members.

Nulls are hashed as such, so they differ from empty texts. Repeated rows are leaves of their
own; rows without an id come first in their group. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.ranking import with_positions
from lapsewise.functions.stored import written

FANOUT = 16
#: Levels of the tree inside one block, so a block has up to ``FANOUT ** INSIDE`` leaves.
INSIDE = 2
_STEP = "array<struct<before:string,after:string>>"


def joined_hash(nodes: Column) -> Column:
    """Hash of an array of hashes, concatenated as lowercase hex."""
    return F.sha2(F.array_join(nodes, ""), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row: each value as its number of UTF-8 bytes, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _neighbours(nodes: Column, at: Column) -> Column:
    """The other nodes of the run that holds position ``at``, before and after it."""
    inside = at % FANOUT
    return F.struct(
        F.array_join(F.slice(nodes, at - inside + 1, inside), "").alias("before"),
        F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - inside), "").alias("after"),
    )


def _blocks(leaves: DataFrame) -> DataFrame:
    """One row per block of the trees: its leaves, its inner levels, its root, and how many blocks the tree has."""
    number = F.floor((F.col("place") - 1) / FANOUT ** INSIDE)
    blocks = leaves.groupBy("tree", number.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "leaf", "row"))).alias("rows")
    )
    trees = leaves.groupBy("tree").agg((F.floor((F.max("place") - 1) / FANOUT ** INSIDE) + 1).alias("blocks"))
    blocks = blocks.join(trees, "tree").withColumn("level0", F.col("rows.leaf"))
    for i in range(INSIDE):
        below = F.col(f"level{i}")
        parents = F.transform(F.sequence(F.lit(1), F.size(below), F.lit(FANOUT)), lambda at: joined_hash(F.slice(below, at, FANOUT)))
        # A tree ends at its first single node; a block of a larger tree goes on to its full height.
        blocks = blocks.withColumn(f"level{i + 1}", F.when((F.size(below) > 1) | (F.col("blocks") > 1), parents))
        blocks = blocks.withColumn(f"level{i + 1}", F.coalesce(f"level{i + 1}", F.array().cast("array<string>")))
    top = F.coalesce(*(F.get(f"level{i}", F.lit(0)) for i in reversed(range(INSIDE + 1))))
    return written(blocks.withColumn("node", top), "tree-blocks")


def _trade(blocks: DataFrame) -> DataFrame:
    """``tree``, ``block``, the tree's root as ``node``, and the neighbours on the ``way`` from the block to it."""
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    state = blocks.select("tree", "block", "blocks", "node", F.array().cast(_STEP).alias("way"))
    span = 1
    while span < most:
        block, blocks_left = F.col("block"), F.col("blocks")
        digit, low = F.floor(block / span) % FANOUT, block % span
        # The tree's last subtree may have fewer blocks than its neighbours: each stands in for several.
        size = F.least(F.lit(span), blocks_left - (block - low))
        partner = F.explode(F.when((digit > 0) & (size < span), F.sequence(low, F.lit(span - 1), size)).otherwise(F.array(low)))
        sent = state.where(blocks_left > span).select("*", digit.alias("digit"), F.floor(block / (span * FANOUT)).alias("high"), partner.alias("partner"))
        own = F.col("partner") == F.col("block") % span
        met = sent.groupBy("tree", "blocks", "high", "partner").agg(
            F.array_sort(F.collect_list(F.struct("digit", "node", F.when(own, F.col("block")).alias("block"), F.when(own, F.col("way")).alias("way")))).alias("met")
        )
        nodes = F.col("met.node")
        met = met.select("tree", "blocks", nodes.alias("nodes"), joined_hash(nodes).alias("parent"), F.posexplode("met").alias("at", "one"))
        risen = met.where("one.block IS NOT NULL").select(
            "tree", "one.block", "blocks", F.col("parent").alias("node"), F.concat("one.way", F.array(_neighbours(F.col("nodes"), F.col("at")))).alias("way")
        )
        state = state.where(blocks_left <= span).union(risen)
        span *= FANOUT
    return state


def _way_inside(at: Column) -> Column:
    """The neighbours of a block's leaf on its way to the block's root."""
    steps = [
        F.when(F.size(f"level{i + 1}") > 0, _neighbours(F.col(f"level{i}"), F.floor(at / FANOUT ** i).cast("int"))) for i in range(INSIDE)
    ]
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def prove_rows(rows: DataFrame, group: Column, order: Column, leaf: Column, claimed: Column, keep: Column) -> DataFrame:
    """Every row's ``leaf`` hash, its group's ``subroot``, the dataset's ``root``, ``proof``, and ``folded``.

    ``proof`` is the hash of all neighbours on the way up. ``folded`` is the root that follows
    from those neighbours and ``claimed``, the hash of the row as someone hands it over (null:
    the leaf's own): it equals ``root`` only if the row is unchanged. ``keep`` is returned as ``kept``.
    """
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    hashed = rows.select(tree.alias("tree"), order.alias("order"), leaf.alias("leaf"), F.struct(keep.alias("kept"), claimed.alias("claimed")).alias("row"))
    placed = with_positions(hashed, [F.col("order"), F.col("leaf")], ["tree"], "place")
    blocks = _blocks(placed)
    risen = written(_trade(blocks), "ways")

    groups = risen.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("node").alias("leaf"))
    tops = _blocks(with_positions(groups, [F.col("row")], ["tree"], "place"))
    crown = tops.join(_trade(tops).withColumnRenamed("node", "root"), ["tree", "block", "blocks"])
    every = F.transform("rows", lambda r, i: F.struct(r.row.alias("tree"), F.concat(_way_inside(i), "way").alias("crown")))
    crown = crown.select("root", F.inline(every))

    ways = risen.select("tree", "block", F.col("node").alias("subroot"), "way").join(crown, "tree")
    known = blocks.drop("node").join(ways.withColumn("way", F.concat("way", "crown")).drop("crown"), ["tree", "block"])

    def proven(row: Column, at: Column) -> Column:
        way = F.concat(_way_inside(at), "way")
        return F.struct(
            row.row.kept.alias("kept"), row.leaf.alias("leaf"),
            F.sha2(F.array_join(F.transform(way, lambda s: F.concat(s.before, s.after)), ""), 256).alias("proof"),
            F.aggregate(way, F.coalesce(row.row.claimed, row.leaf), lambda h, s: F.sha2(F.concat(s.before, h, s.after), 256)).alias("folded"),
        )

    return known.select("subroot", "root", F.inline(F.transform("rows", proven)))
