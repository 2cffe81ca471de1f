"""A Merkle manifest of a table: one root for all records and a proof for each.

Records of a group are the leaves of its tree, in the order of their ids.
``fanout`` consecutive nodes become the hash of their hashes, a last run with
fewer of them too, until one node remains.  The roots of the groups, in the
order of their names with NULL first, form the tree above them.

The digits of a leaf's rank are its path from the root.  All leaves that share
their upper digits are a block and go to one task, where the lower digits are
grouped away one after the other; each parent keeps its children as a nested
array of structs.  Block roots are the leaves of the next, much smaller tree.
A block then meets the path above it, and unfolding the nested structs gives
each record its proof.

Rows with equal ids are ordered by their hash.  A group without rows has no
root, and an empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.operators.ranking import global_rank
from tabtext.runtime import cut_lineage, join_small

DIGITS = 8  # rank digits grouped away in a block; with two children a node, 256 leaves
NO_STEPS = "array<struct<before:string,after:string>>"


def record_hash(*fields: Column) -> Column:
    """SHA-256 of the fields as text, each with its length in bytes; NULL is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf hash and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof joined, from the leaf upwards."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def prove_records(
    records: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", group_col: str = "lang", fanout: int = 2, digits: int = DIGITS
) -> DataFrame:
    """Every row of ``records`` with ``subroot``, ``root`` and ``proof``.

    ``leaf_col`` holds the hash of the record.  A proof is an array of steps
    from the leaf upwards; each has the hashes ``before`` and ``after`` the
    node.  ``fold_proof`` turns a leaf hash and its proof into the root.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    named = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = records.select(named.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("hash"), row.alias("row"))
    ranked = global_rank(leaves, [F.col("tree"), F.asc_nulls_first("id"), F.col("hash")])
    trees = cut_lineage(ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size")))
    nodes = join_small(ranked, trees, "tree").select("tree", "size", (F.col("rank") - F.col("first")).alias("position"), "hash", "row")
    blocks = _proven_blocks(nodes, _largest(trees), fanout, digits)

    roots, groups = blocks.where("block = 0").select("tree", F.col("root").alias("hash")), trees.count()
    top = global_rank(roots, [F.col("tree")]).select(
        F.lit("").alias("tree"), F.lit(groups).alias("size"), (F.col("rank") - 1).alias("position"), "hash", F.struct("tree").alias("row")
    )
    above = _unfold(_proven_blocks(top, groups, fanout, digits), fanout, digits)
    above = above.select("row.tree", F.col("root").alias("top_root"), F.col("proof").alias("top_proof"))
    found = _unfold(join_small(blocks, above, "tree"), fanout, digits, "top_root", "top_proof")
    return found.select("row.*", F.col("root").alias("subroot"), F.col("top_root").alias("root"), F.concat("proof", "top_proof").alias("proof"))


def _largest(trees: DataFrame) -> int:
    return trees.agg(F.max("size")).first()[0] or 0


def _several(size: Column, fanout: int, level: int) -> Column:
    """Whether a tree has more than one node on this level, so that they get parents."""
    return size > fanout**level


def _proven_blocks(nodes: DataFrame, largest: int, fanout: int, digits: int) -> DataFrame:
    """One row for each block of ``fanout ** digits`` consecutive nodes of a tree.

    ``nodes`` has ``tree``, ``size`` (nodes of that tree), ``position``,
    ``hash`` and ``row``; ``largest`` is the greatest size.  Columns are
    ``tree``, ``size``, ``block``, ``node`` (nested), and the tree's ``root``
    with the ``steps`` from the block up to it.
    """
    span = fanout**digits
    names = [f"digit{i}" for i in range(digits)]
    place = {n: F.pmod(F.floor(F.col("position") / F.lit(fanout**i)), F.lit(fanout)).cast("int") for i, n in enumerate(names)}
    block = F.floor(F.col("position") / F.lit(span)).alias("block")
    rolled = nodes.select("tree", "size", block, *[c.alias(n) for n, c in place.items()], F.struct("hash", "row").alias("node"))
    rolled = rolled.repartition("tree", "block")
    for level, digit in enumerate(names):
        children = F.sort_array(F.collect_list(F.struct(digit, "node")))
        rolled = rolled.groupBy("tree", "size", "block", *names[level + 1 :]).agg(children.alias("children"))
        hashes = F.array_join(F.col("children.node.hash"), "")
        parent = F.when(_several(F.col("size"), fanout, level), F.sha2(hashes, 256)).otherwise(hashes)
        rolled = rolled.select("tree", "size", "block", *names[level + 1 :], F.struct(parent.alias("hash"), "children").alias("node"))
    blocks = cut_lineage(rolled)
    if largest <= span:
        return blocks.select("*", F.col("node.hash").alias("root"), F.array().cast(NO_STEPS).alias("steps"))
    heads = blocks.select("tree", F.ceil(F.col("size") / F.lit(span)).alias("size"), F.col("block").alias("position"), "node.hash", F.struct("block").alias("row"))
    above = _unfold(_proven_blocks(heads, -(-largest // span), fanout, digits), fanout, digits)
    above = above.select("tree", "row.block", "root", F.col("proof").alias("steps"))
    return join_small(blocks, above, ["tree", "block"])


def _unfold(blocks: DataFrame, fanout: int, digits: int, *others: str) -> DataFrame:
    """``tree``, ``row``, ``root``, ``proof`` and ``others`` for each leaf of the blocks."""
    found = F.array(F.struct("node", F.col("steps").alias("proof")))
    for level in reversed(range(digits)):
        found = F.flatten(F.transform(found, _children(_several(F.col("size"), fanout, level))))
    opened = blocks.select("tree", "root", *others, F.explode(found).alias("leaf"))
    return opened.select("tree", "root", *others, "leaf.node.row", "leaf.proof")


def _children(hashed: Column):
    """From a nested node with its proof to its children with theirs."""

    def open_node(parent: Column) -> Column:
        children, hashes = parent["node"]["children"], parent["node"]["children"]["node"]["hash"]

        def step(child: Column, place: Column) -> Column:
            before = F.array_join(F.slice(hashes, F.lit(1), place), "")
            after = F.array_join(F.slice(hashes, place + 2, F.size(hashes)), "")
            steps = F.array(F.struct(before.alias("before"), after.alias("after")))
            return F.struct(child["node"].alias("node"), F.when(hashed, F.concat(steps, parent["proof"])).otherwise(parent["proof"]).alias("proof"))

        return F.transform(children, step)

    return open_node
