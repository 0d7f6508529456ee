"""What conversations have in common from their start: a trie over their turns.

A node stands for the first turns of one or more conversations. Nodes are found
by grouping: a running hash over the turns names every start of a conversation.
Totals over subtrees come from parallel tree contraction. Each round compresses
every chain of nodes with a single child into its last node, by joins that double
their reach, and rakes the leaves into their parents. At least half of the
remaining nodes go in a round, however deep the trie is. The contracted chains
are then expanded again, the last ones first, so that each node gets its total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged

NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_starts(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every start of every conversation, the empty one included:
    ``conv_id, depth, node, parent, words, last``.

    ``node`` and ``parent`` are 128-bit hashes of the turns up to here and up to
    the turn before, ``words`` counts the words of the last turn's text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", F.lit(1).alias("place"), "turn", F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), role, text).alias("y"), F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("words"),
    ).filter("conv_id is not null")
    ids = rows.select("conv_id").union(conversations.select("conv_id").filter("conv_id is not null")).distinct()
    nothing = ids.select("conv_id", *(F.lit(0).alias(c) for c in ("place", "turn", "x", "y", "words")))
    along = Window.partitionBy("conv_id").orderBy("place", "turn", "x", "y")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = (F.bit_xor(F.xxhash64(*c)).over(so_far) for c in (("depth", "x", "y"), ("y", "depth", "x")))
    return (
        rows.union(nothing)
        .withColumn("depth", F.row_number().over(along).cast("long") - 1)
        .withColumn("node", F.struct(*(half.alias(name) for half, name in zip(halves, "ab", strict=True))))
        .select(
            "conv_id", "depth", "node", F.lag("node").over(along).alias("parent"), "words",
            F.lead("depth").over(along).isNull().alias("last"),
        )
    )


def joined_ids(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of each node's ``conv_id``s in ascending order, joined with commas.

    A digest has to be taken in order. Sorted ranges of ids are written out in
    many tasks first, so a node with very many ids is left with few, long rows.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[: len(a)]
            bounds = zip(starts.tolist(), [*starts[1:].tolist(), len(a)], strict=True)
            texts = pa.array([",".join(map(str, ids[i:j].tolist())) for i, j in bounds], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c[starts]) for c in (a, b, ids)] + [texts], ["a", "b", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest()), strict=True))], schema)

    names = ["a", "b", "ends_sha256"]
    schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string()), strict=True)))
    order = ["a", "b", "conv_id"]
    ranges = ends.select("node.a", "node.b", "conv_id").repartitionByRange(*order).sortWithinPartitions(*order)
    long_rows = ranges.mapInArrow(pieces, "a long, b long, first long, ids string")
    in_order = long_rows.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    found = in_order.mapInArrow(digests, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _compressed(chains: DataFrame, values: list[str]) -> DataFrame:
    """Let every node of a chain point past the chain (``next``) and hold the sums up to there."""
    while True:
        ahead = chains.select(F.col("node").alias("next"), F.col("next").alias("_next"), *(F.col(v).alias(f"_{v}") for v in values))
        sums = [(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]
        chains = staged(
            chains.join(ahead, "next", "left").select(
                "node", "parent", F.coalesce("_next", "next").alias("next"), *sums, F.col("_next").isNotNull().alias("moved")
            ),
            "chains",
        )
        if chains.filter("moved").isEmpty():
            return chains.drop("moved")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """Return ``node`` and, for each of ``values``, its sum over the node's subtree.

    ``tree`` has ``node``, ``parent`` (null for the root) and the values (long).
    """
    values = [*values, "_steps"]  # the first node of a chain is the one with most steps to its end
    live = tree.select("node", "parent", *values[:-1], F.lit(1).cast("long").alias("_steps"), F.lit(False).alias("leaf"),
                       *(F.lit(0).cast("long").alias(f"above_{v}") for v in values))
    done, contracted = [], []
    while True:
        # What compressed chains above a node hold (above_*), and the sums of leaves, go to the parent.
        below = live.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~F.col("leaf")).alias("kids"), F.min(F.when(~F.col("leaf"), F.col("node"))).alias("next"),
            *(F.sum(F.col(f"above_{v}") + F.when(F.col("leaf"), F.col(v)).otherwise(0)).alias(f"_{v}") for v in values),
        )
        known = staged(
            live.filter("not leaf").join(below, "node", "left").select(
                "node", "parent", "next", F.coalesce("kids", F.lit(0)).alias("kids"),
                *(F.col(v) if v == "_steps" else (F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values),
            ),
            "tree",
        )
        single = (F.col("kids") == 1) & F.col("parent").isNotNull()
        chains = _compressed(known.filter(single).drop("kids"), values)
        contracted.append(chains)
        tops = chains.groupBy(F.col("next").alias("node")).agg(F.max_by(F.struct("parent", *values), "_steps").alias("top"))
        live = staged(
            known.filter(~single).join(tops, "node", "left").select(
                "node", F.coalesce("top.parent", "parent").alias("parent"), *values, (F.col("kids") == 0).alias("leaf"),
                *(F.coalesce(f"top.{v}", F.lit(0)).alias(f"above_{v}") for v in values),
            ),
            "tree",
        )
        done.append(live.filter("leaf").select("node", *values[:-1]))
        if live.filter("not leaf").isEmpty():
            break
    totals = done[0]
    for leaves in done[1:]:
        totals = totals.union(leaves)
    for chains in reversed(contracted):
        ends = totals.select(F.col("node").alias("next"), *(F.col(v).alias(f"_{v}") for v in values[:-1]))
        sums = [(F.col(v) + F.col(f"_{v}")).alias(v) for v in values[:-1]]
        totals = totals.union(staged(chains.join(ends, "next").select("node", *sums), "expanded"))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct start of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``. Turns are
    ordered by number, null first; equally numbered ones by a hash of their
    content. Null roles and texts are empty; rows without a ``conv_id`` are left
    out. Repeated rows are turns of their own. ``conversations`` may name further
    ids (``conv_id``) that have no turns. Other columns are ignored.

    Columns: ``conv_id`` (the smallest that starts this way), ``depth`` (number
    of turns), ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree, itself
    included), ``saved_tokens`` (words that needn't be read again if every node of the
    subtree is read once) and ``ends_sha256`` (digest of the ids of conversations
    that end here, ascending and joined with commas). No conversations, no rows.
    """
    starts = staged(conversation_starts(turns, turns if conversations is None else conversations), "starts")
    nodes = starts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("words").alias("words"),
    )
    nodes = staged(nodes, "nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Sort-merge, so that the many children of one parent can be split over tasks.
    placed = staged(nodes.join(parents.hint("merge"), "parent", "left"), "placed")
    childless = F.coalesce("n_children", F.lit(0))
    tree = staged(
        placed.join(children, "node", "left").withColumns({
            "n_children": childless,
            "n_leaves": (childless == 0).cast("long"),
            "saved_tokens": ((F.col("n_convs") - 1) * F.col("words")).cast("long"),
        }),
        "tree",
    )
    if tree.isEmpty():
        sums = tree
    else:
        sums = subtree_sums(tree, ["n_leaves", "saved_tokens"])
    ends = joined_ids(starts.filter("last"))
    return (
        tree.drop("n_leaves", "saved_tokens")
        .join(sums.select("node", "n_leaves", "saved_tokens"), "node")
        .join(ends, "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )
