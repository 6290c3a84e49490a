"""A manifest that proves, document by document, that a dataset is unchanged.

Leaves of a tree are numbered; every 16 neighbours become one node, and so on up to the root. Inside
blocks of 4,096 leaves the digits of these numbers are grouped away one after the other, which nests
the nodes of a block in a single row. Block roots are rolled up in the same way, and so are the roots
of all trees. A block that knows what stands above it then unfolds into its leaves and their proofs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.operators.ordering import sort_with_position

#: Bits of a digit (a node has up to 16 children), and digits that are rolled up in one block.
BITS, DIGITS = 4, 3
BLOCK = 1 << BITS * DIGITS
PROOF = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of all parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its byte count, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (tree, size, place, hash, below): the same columns, one row for each block.

    ``size`` is the number of nodes that the tree has. A digit is left out where one node remains.
    """
    rows = nodes.withColumn("block", F.shiftright("place", BITS * DIGITS)).repartition("tree", "block")
    for digit in range(DIGITS):
        run = F.array_sort(F.collect_list(F.struct("place", "hash", "below")), lambda a, b: (a["place"] - b["place"]).cast("int"))
        rows = rows.groupBy("tree", "size", "block", F.shiftright("place", BITS).alias("place")).agg(run.alias("below"))
        whole = F.col("size") > 1 << BITS * digit
        rows = rows.withColumn("hash", F.when(whole, digest(_joined(F.col("below.hash")))).otherwise(F.col("below")[0]["hash"]))
    return rows.select("tree", "size", "place", "hash", "below")


def _unfolded(blocks: DataFrame) -> DataFrame:
    """What each leaf holds (``below``), with what its block knows and the siblings on its way up."""
    rows = blocks
    for digit in reversed(range(DIGITS)):
        rows = rows.select("size", "proof", "subroot", "root", F.col("below.hash").alias("run"), F.posexplode("below").alias("at", "node"))
        left, right = F.slice("run", 1, F.col("at")), F.slice("run", F.col("at") + 2, 1 << BITS)
        step = F.array(F.struct(_joined(left).alias("left"), _joined(right).alias("right")))
        proof = F.when(F.col("size") > 1 << BITS * digit, F.concat(step, "proof")).otherwise(F.col("proof"))
        rows = rows.select("size", proof.alias("proof"), "subroot", "root", "node.hash", "node.below")
    return rows.select("below", "hash", "proof", "subroot", "root")


def _proved(nodes: DataFrame, trees: int) -> DataFrame:
    """Proofs of all ``nodes``, which form the given number of trees, up to a common root."""
    blocks = stored(_rolled_up(nodes), "merkle-blocks")
    place = F.struct("tree", "place").alias("below")
    split = (blocks.agg(F.max("size")).first()[0] or 0) > BLOCK
    if split:
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        above = _proved(blocks.select("tree", size, "place", "hash", place), trees)
    elif trees > 1:
        above = _proved(blocks.select(F.lit(0).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("place"), "hash", place), 1)
    else:
        return _unfolded(blocks.select("*", F.array().cast(PROOF).alias("proof"), F.col("hash").alias("subroot"), F.col("hash").alias("root")))
    above = above.select("below.*", "proof", "subroot", "root")
    joined = blocks.join(above, ["tree", "place"])
    return _unfolded(joined if split else joined.withColumn("subroot", F.col("hash")))


def with_proofs(leaves: DataFrame, tree: str, order_by: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` with columns ``subroot`` (of their tree), ``root`` (of all trees) and ``proof``.

    Rows with the same value of ``tree`` form one tree, in the order of ``order_by``; trees are
    ordered by that value. Nulls come first, and repeated rows are leaves of their own. ``proof``
    holds the joined digests to the left and right on every level. ``leaves`` is carried along in
    blocks, so it should hold keys and digests, not texts. An empty table gives no rows. Columns of
    ``leaves`` that are named subroot, root or proof are replaced.
    """
    held = leaves.select(F.col(tree).alias("tree"), F.struct(*order_by, leaf).alias("order"), F.struct("*").alias("below"))
    held = stored(held.withColumn("tie", F.monotonically_increasing_id()), "merkle-leaves")
    ranked = sort_with_position(held, [F.col("tree"), F.col("order"), F.col("tie")])
    sizes = ranked.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    sizes = sort_with_position(sizes, [F.col("tree")], "number")
    place = (F.col("position") - F.col("first")).alias("place")
    same = ranked["tree"].eqNullSafe(sizes["tree"])
    nodes = ranked.join(sizes, same).select((F.col("number") - 1).alias("tree"), "size", place, F.col("below")[leaf].alias("hash"), "below")
    proved = _proved(nodes, sizes.count())
    names = [F.col("below")[c].alias(c) for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    return proved.select(*names, "subroot", "root", "proof")


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof."""
    return digest(_joined(F.transform(proof, lambda step: F.concat(step["left"], step["right"]))))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to; it equals the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))
