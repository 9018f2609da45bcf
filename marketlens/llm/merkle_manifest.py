"""A Merkle tree over a dataset: one digest for all rows, and for each row a proof that it belongs.

The tree is worked out by time-forward processing. Every node has a label, and labels of
parents are greater than those of their children. A priority queue ordered by label takes
the digests that children send and delivers them when their parent's turn has come. The way
back runs through the labels in reverse: a parent sends each child its siblings' digests,
followed by the proof it has received itself.

Trees are larger than any task, so the queue is kept outside: nodes are dealt out in blocks
of consecutive places, a block works off its part of the queue, and what it sends further
up lies in a table that Spark delivers, sorted into blocks, to the next round.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from marketlens.llm.storage import stored
from marketlens.session import shuffle_partitions

#: Children of a node.
FAN_OUT = 3
#: Levels of the tree that one block covers, and the nodes that come into it at most.
BLOCK_LEVELS = 7
BLOCK = FAN_OUT ** BLOCK_LEVELS

#: One step of a proof: the digests of the siblings before and after the node, joined.
PROOF = "array<struct<before:string,after:string>>"
PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in a form that no two different rows share: ``-`` for NULL, else byte count and value."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(framed, values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the tree's root only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def process(digests: list[str], size: int) -> Iterator[tuple[tuple[int, int], list[str]]]:
    """(label, digests of the children) of every inner node over a block's ``digests``, in the order of labels.

    ``size`` counts the nodes of the whole tree on the block's lowest level; a tree that has
    come down to one node grows no further. A label is the last place that a node can cover,
    then its level, so all children come before their parent. Memory is bounded by the block.
    """
    levels = 0
    while levels < BLOCK_LEVELS and size > 1:
        size, levels = -(-size // FAN_OUT), levels + 1
    queue = [((place, 0), place, digest) for place, digest in enumerate(digests)]
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            _, place, digest = heapq.heappop(queue)
            children.append(digest)
        level = label[1]
        if level:
            yield label, children
            digest = sha256("".join(children).encode()).hexdigest()
        if level < levels:
            width = FAN_OUT ** (level + 1)
            heapq.heappush(queue, ((place // width * width + width - 1, level + 1), place, digest))


def block_top(nodes: pa.Table) -> pa.Table:
    """The topmost node of a block, as a node of the next round."""
    nodes = nodes.sort_by("place")
    size, top = nodes["size"][0].as_py(), nodes["digest"][0].as_py()
    for _, children in process(nodes["digest"].to_pylist(), size):
        top = sha256("".join(children).encode()).hexdigest()
    return pa.table([nodes["tree"][:1], pa.array([nodes["block"][0].as_py()]), pa.array([-(-size // BLOCK)]), pa.array([top])],
                    ["tree", "place", "size", "digest"])


def block_proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a block with their proofs, sent down from its topmost node, whose own proof is in ``above``."""
    nodes, proof = nodes.sort_by("place"), above["proof"][0].as_py()
    inner = list(process(nodes["digest"].to_pylist(), nodes["size"][0].as_py()))
    received = {inner[-1][0] if inner else (0, 0): proof}
    for (last, level), children in reversed(inner):
        proof, width = received.pop((last, level)), FAN_OUT ** (level - 1)
        first = last + 1 - FAN_OUT * width
        for k in range(len(children)):
            step = {"before": "".join(children[:k]), "after": "".join(children[k + 1:])}
            received[first + (k + 1) * width - 1, level - 1] = [step, *proof]
    return nodes.append_column("proof", pa.array([received[k, 0] for k in range(len(nodes))], PROOF_TYPE))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` and the tree's ``size``.

    Rows are sorted over all tasks, so a tree may hold any share of them. How many rows of a
    tree the tasks before have gives the place of a task's first row.
    """
    ranged = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), "tree", *order).sortWithinPartitions("tree", *order)
    # The generated id has the task's number in its upper bits, and counts the task's rows in the lower 33.
    ranged = stored(ranged.withColumn("index", F.monotonically_increasing_id()), "sorted-leaves")
    ranged = ranged.withColumn("task", F.shiftright("index", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = ranged.groupBy("tree", "task").agg(F.min("index").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(counts, ["tree", "task"]).withColumn("place", F.col("index") + F.col("shift")).drop("index", "task", "shift")


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of each round, up to the one in which every tree has come down to one node."""
    rounds, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(rounds) == 1 or size > 1:
        tops = in_blocks(rounds[-1].select("tree", "place", "size", "digest")).groupBy("tree", "block").applyInArrow(
            block_top, "tree string, place long, size long, digest string")
        rounds.append(stored(tops, "tree-tops"))
        size = -(-size // BLOCK)
    return rounds


def send_proofs(rounds: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The nodes of the first round with their proofs. ``proofs`` (tree, place, proof) has those of the last round's nodes."""
    for nodes in reversed(rounds[:-1]):
        nodes = in_blocks(nodes)
        proofs = nodes.groupBy("tree", "block").cogroup(proofs.select("tree", "place", "proof").groupBy("tree", "place")).applyInArrow(
            block_proofs, StructType([*nodes.schema.fields, StructField("proof", DataType.fromDDL(PROOF))]))
    return proofs


def merkle_manifest(docs: DataFrame, leaf: Column, keep: dict[str, Column], tree: str = "source", order: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its leaf, its proof, the root of its tree and the root of all.

    ``leaf`` is the row's digest (see :func:`leaf_digest`). Rows with the same ``tree`` value
    form one tree, NULL like any value, with leaves ascending by ``order``, NULL first; rows
    that tie are ordered by their leaf. The trees' roots, ascending by their value, form the
    tree above. The columns of the result are those of ``keep``, then ``leaf``, ``proof``,
    ``subroot`` and ``root``. An empty table has no root and gives an empty result. Repeated
    rows are leaves of their own. Texts are read once and never leave their task.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit(""))  # sorts NULL first and is never NULL
    leaves = stored(docs.select(name.alias("tree"), F.col(order).alias("key"), leaf.alias("digest"),
                                F.struct(*[c.alias(n) for n, c in keep.items()]).alias("row")), "leaves")
    lower = grow(numbered(leaves, ["key", "digest"]))
    subroots = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    upper = grow(numbered(subroots, ["key"]))
    top = upper[-1].first()
    proofs = send_proofs(upper, upper[-1].select("tree", "place", F.array().cast(PROOF).alias("proof")))
    proofs = send_proofs(lower, proofs.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "proof"))
    trees, depth = lower[-1].count(), 0
    while FAN_OUT ** depth < trees:
        depth += 1
    below = F.slice("proof", 1, F.size("proof") - depth)  # the steps up to the root of the row's own tree
    return proofs.select("row.*", F.col("digest").alias("leaf"), "proof", folded_root(F.col("digest"), below).alias("subroot"),
                         F.lit(top and top["digest"]).cast("string").alias("root"))
