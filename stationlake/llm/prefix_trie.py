"""Conversations as a trie of their turns, and what sharing prefixes would save.

Conversations that begin alike share the nodes of those turns. How many leaves
and tokens lie below a node is found by the Euler-tour technique: each node has
an arc that enters it and one that leaves it, and all arcs form one linked list
around the trie. Ranking that list gives every arc the sums of all that follows
it, and a subtree's sums are the difference between its two arcs.

No step works on one node's children, members or subtree as a whole, so a first
turn that most conversations share is no harder than any other:

* Nodes are numbered by their first conversation and depth and dealt into
  blocks. Siblings are linked within a block, and blocks by their first ones.
* Arcs follow the list within their block first. Only the places where the list
  enters a block remain, and these are ranked by pointer jumping, in rounds that
  each double the distance covered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm import texts
from stationlake.operators import keys
from stationlake.session import materialize

# Java's expression for a word, as everywhere in this package.
WORD = r"[^\x20\x09-\x0D]+"
# Nodes per block; two arcs each are ranked in memory.
BLOCK = 1 << 11
# Conversation ids joined into one text at a time, before a node's are hashed.
ID_BLOCK = 1 << 12
NODE = ["a", "b"]
PARENT = ["pa", "pb"]


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv, depth, a, b, pa, pb, words, last)``: every prefix of every conversation, the empty one included.

    ``(a, b)`` is a 128-bit hash of all turns so far and ``(pa, pb)`` that of
    the prefix one turn shorter. Texts are hashed where they are read and
    don't travel.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.struct(
        turns["turn"].alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), F.concat(role, text)).cast("binary"))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    rows = turns.select(turns["conv_id"].cast("long").alias("conv"), said.alias("said"))
    if conversations is not None:
        alone = conversations.select(conversations["conv_id"].cast("long").alias("conv"), F.lit(None).alias("said"))
        rows = rows.unionByName(alone)
    whole = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, depth, words, last, conv = [], [], [], [], []
            for c, said in zip(*(column.to_pylist() for column in batch.columns)):
                running = hashlib.md5()
                nodes += [bytes(16), bytes(16)]
                for turn in said:
                    running.update(turn["digest"])
                    nodes += [running.digest(), nodes[-2]]
                depth += range(len(said) + 1)
                words += [0, *(turn["words"] for turn in said)]
                last += [False] * len(said) + [True]
                conv += [c] * (len(said) + 1)
            halves = np.frombuffer(b"".join(nodes), "<i8").reshape(-1, 4)
            columns = [pa.array(conv, pa.int64()), pa.array(depth, pa.int32())]
            columns += [pa.array(np.ascontiguousarray(h)) for h in halves.T]
            columns += [pa.array(words, pa.int64()), pa.array(last, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["conv", "depth", *NODE, *PARENT, "words", "last"])

    return whole.mapInArrow(walk, "conv long, depth int, a long, b long, pa long, pb long, words long, last boolean")


def link_nodes(members: DataFrame) -> DataFrame:
    """One row per node, numbered from 1 as ``pos``, with its parent, first child and next sibling."""
    nodes = members.groupBy(*NODE).agg(
        F.min("conv").alias("conv"),
        F.count(F.lit(1)).alias("n_convs"),
        *(F.min(c).alias(c) for c in ("depth", *PARENT, "words")),
    )
    block = F.floor(F.col("pos") / BLOCK)
    nodes = materialize(keys.places(nodes, [F.col("conv"), F.col("depth")]).withColumn("block", block), "trie-nodes")
    below = nodes.where("depth > 0")
    parents = nodes.select(
        *(F.col(n).alias(p) for n, p in zip(NODE, PARENT)), F.col("pos").alias("parent"), F.col("conv").alias("parent_conv")
    )
    # A parent's children in one block; the rows of one parent are at most as many as there are blocks.
    groups = below.groupBy(*PARENT, "block").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    children = groups.groupBy(*PARENT).agg(F.min("first").alias("first_child"), F.sum("n").alias("n_children"))
    following = F.lead("first").over(Window.partitionBy(*PARENT).orderBy("block"))
    groups = groups.withColumn("next_group", following).join(parents, PARENT).drop("first", "n")
    beside = F.lead("pos").over(Window.partitionBy(*PARENT, "block").orderBy("pos"))
    linked = below.withColumn("beside", beside).join(groups, [*PARENT, "block"])
    linked = nodes.where("depth = 0").unionByName(linked, allowMissingColumns=True)
    children = children.select(*(F.col(p).alias(n) for n, p in zip(NODE, PARENT)), "first_child", "n_children")
    return (
        linked.withColumn("sibling", F.coalesce("beside", "next_group"))
        .join(children, NODE, "left")
        .select(*NODE, "pos", "conv", "depth", "n_convs", "words", "parent", "parent_conv", "first_child", "n_children", "sibling")
    )


def _follow(weights: list[str]):
    """Within one block: how far each arc gets along the list, and the sums of the weights on the way."""

    def follow(arcs: pa.Table) -> pa.Table:
        arc = arcs.column("arc").to_numpy()
        order = np.argsort(arc)
        arc, after = arc[order], arcs.column("next").fill_null(-1).to_numpy()[order]
        place = np.minimum(np.searchsorted(arc, after), len(arc) - 1)
        inside = arc[place] == after
        own = np.stack([arcs.column(w).to_numpy()[order] for w in weights])
        # Every arc points to the next one; the last inside the block points to itself and counts at the end.
        to = np.where(inside, place, np.arange(len(arc)))
        sums = np.where(inside, own, 0)
        while (to[to] != to).any():
            sums = sums + sums[:, to]
            to = to[to]
        sums = sums + own[:, to]
        left = after[to]
        columns = [pa.array(arc), pa.array(left, mask=left < 0), *(pa.array(np.ascontiguousarray(s)) for s in sums)]
        return pa.Table.from_arrays(columns, ["arc", "next", *weights])

    return follow


def rank_list(arcs: DataFrame, weights: list[str]) -> DataFrame:
    """``(arc, *weights)``: for each arc of a linked list, the sums over it and all arcs after it.

    ``arcs`` has ``arc``, ``next`` (null for the last), the weights and
    ``block``, which groups arcs into sets that fit into memory.
    """
    schema = ", ".join(f"{c} long" for c in ("arc", "next", *weights))
    near = materialize(arcs.groupBy("block").applyInArrow(_follow(weights), schema), "tour")
    entered = near.where("next is not null").select(F.col("next").alias("arc")).distinct()
    state = materialize(near.join(entered, "arc", "left_semi"), "tour")
    while state.where("next is not null").limit(1).count():
        ahead = state.select(F.col("arc").alias("next"), F.col("next").alias("then"), *(F.col(w).alias(f"{w}_on") for w in weights))
        moved = state.join(ahead, "next").select(
            "arc", F.col("then").alias("next"), *((F.col(w) + F.col(f"{w}_on")).alias(w) for w in weights)
        )
        state = materialize(moved.unionByName(state.where("next is null")), "tour")
    rest = state.select(F.col("arc").alias("next"), *(F.col(w).alias(f"{w}_on") for w in weights))
    return near.join(rest, "next", "left").select(
        "arc", *((F.col(w) + F.coalesce(f"{w}_on", F.lit(0))).alias(w) for w in weights)
    )


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive as texts in order, any number for a node."""
    node, running = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if node != (a, b):
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
            else:
                running.update(f",{ids}".encode())
        yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), d)) for d in done], ENDS)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*node, running.hexdigest())))], ENDS)


ENDS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def hash_ends(members: DataFrame) -> DataFrame:
    """``(a, b, ends_sha256)``: a digest of the ids of the conversations that end at a node, ascending."""
    part = F.floor(F.col("conv") / ID_BLOCK).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    ends = members.where("last").groupBy(*NODE, part).agg(ids.alias("ids"))
    ordered = ends.repartition(*NODE).sortWithinPartitions(*NODE, "part")
    return ordered.mapInArrow(_hash_ids, "a long, b long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``,
    one row per turn. ``conversations`` may list ids that have no turns; they
    belong to the root alone. Turns go by ``turn``, null first; those with the
    same number, repeated rows included, all count, in a fixed order. A null
    role or text reads as empty. Rows without a conversation are left out,
    further columns are ignored, and without conversations there is no node.

    A node is named by ``conv_id``, its smallest member, and ``depth``, the
    number of turns; ``parent_conv_id`` is null for the root. ``n_convs``
    counts the conversations that start with its turns, ``n_children`` the
    nodes one turn longer and ``n_leaves`` the childless nodes in its subtree.
    ``saved_tokens`` is the number of words that need not be stored or read
    again if conversations share the nodes of its subtree. ``ends_sha256`` is
    a digest of the conversations that end there, ``tour_enter`` and
    ``tour_exit`` number its two arcs along the tour.
    """
    texts.small_batches(turns.sparkSession)
    members = materialize(prefixes(turns, conversations), "prefixes")
    nodes = materialize(link_nodes(members), "trie")
    enter = F.struct(
        (2 * F.col("pos")).alias("arc"),
        F.coalesce(2 * F.col("first_child"), 2 * F.col("pos") + 1).alias("next"),
        F.col("n_children").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    leave = F.struct(
        (2 * F.col("pos") + 1).alias("arc"),
        F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"),
        F.lit(0).cast("long").alias("leaves"),
        F.lit(0).cast("long").alias("saved"),
    )
    arcs = nodes.select(F.floor(F.col("pos") / BLOCK).alias("block"), F.inline(F.array(enter, leave)))
    ranked = rank_list(arcs.withColumn("steps", F.lit(1).cast("long")), ["steps", "leaves", "saved"])
    # All after entering, less all after leaving, is the subtree.
    leaving = F.col("arc") % 2 == 1
    inside = ranked.groupBy(F.shiftright("arc", 1).alias("pos")).agg(
        *(F.sum(F.when(leaving, -F.col(w)).otherwise(F.col(w))).alias(w) for w in ("leaves", "saved")),
        F.max("steps").alias("enter"),
        F.min("steps").alias("exit"),
    )
    n_arcs = 2 * nodes.count()
    return (
        nodes.join(inside, "pos")
        .join(hash_ends(members), NODE, "left")
        .select(
            F.col("conv").alias("conv_id"),
            F.col("depth").cast("long").alias("depth"),
            F.col("parent_conv").alias("parent_conv_id"),
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
            (F.lit(n_arcs) - F.col("enter")).alias("tour_enter"),
            (F.lit(n_arcs) - F.col("exit")).alias("tour_exit"),
        )
    )
