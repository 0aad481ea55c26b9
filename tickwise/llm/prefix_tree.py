"""The tree of conversation beginnings, and what sharing them would save.

Conversations that begin with the same turns share a path from the root. A node
stands for a sequence of first turns; a trainer or a cache that handles each node
once saves the node's last turn for all but one of its conversations.

Turns are reduced to hashes at once, so no text is shuffled. A node is named by
the combined hashes of its turns with their places, which each range of turns
adds up on its own; a very long conversation is thereby spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.skew import SALTS, salt_of
from tickwise.llm.tree_totals import subtree_totals
from tickwise.operators.numbering import in_ranges, place_in_group
from tickwise.session import new_work_dir, stored

#: From how many children on a node's children look their parent up in several tasks.
MANY_CHILDREN = 100_000
#: Conversation ids listed in one row while the lists of ended conversations are hashed.
IDS_A_ROW = 8192
_LEAD = 32
_HASHED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def conversation_paths(turns: DataFrame, work: str) -> DataFrame:
    """Per turn its conversation, ``depth`` (from 1), length and the names of its node and its parent node."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, _LEAD).alias("lead"), F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit(1), role, text).alias("h2"), F.length(text).cast("long").alias("chars"))
    order = ["turn", "role", "lead", "h1", "h2"]
    placed = place_in_group(in_ranges(rows, ["conv_id", *order], f"{work}/turns"), ["conv_id"], order, "depth")
    placed = stored(placed.select("conv_id", "part", "depth", "chars", F.xxhash64("depth", "h1", "h2").alias("h1"),
                                  F.xxhash64(F.lit(1), "depth", "h1", "h2").alias("h2")), f"{work}/placed")

    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    # At most one conversation reaches from earlier ranges into a range, so this has at most one row a range.
    earlier = parts.select("conv_id", "part", F.bit_xor("h1").over(before).alias("b1"), F.bit_xor("h2").over(before).alias("b2"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = (placed.withColumns({"p1": F.bit_xor("h1").over(so_far), "p2": F.bit_xor("h2").over(so_far)})
              .join(F.broadcast(earlier.filter("b1 is not null")), ["conv_id", "part"], "left"))
    p1, p2 = (F.col(f"p{i}").bitwiseXOR(F.coalesce(f"b{i}", F.lit(0))) for i in (1, 2))
    return joined.select("conv_id", F.col("depth").cast("int").alias("depth"), "chars", F.struct(p1.alias("a"), p2.alias("b")).alias("node"),
                         F.struct(p1.bitwiseXOR(F.col("h1")).alias("a"), p2.bitwiseXOR(F.col("h2")).alias("b")).alias("parent"))


def _root():
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _with_parent_conversation(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``. Children of a node that has very many are dealt over several tasks."""
    names = nodes.select(F.col("node").alias("_name"), F.col("conv_id").alias("_conv"), "children")
    many = (names.filter(F.col("children") >= MANY_CHILDREN).drop("children")
            .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    first = (nodes.withColumn("_at", salt_of("node"))
             .join(many, (F.col("parent") == F.col("_name")) & (F.col("_at") == F.col("_slice")), "left")
             .withColumnRenamed("_conv", "_found").drop("_name", "_slice", "_at"))
    few = names.filter(F.col("children") < MANY_CHILDREN).drop("children")
    # Rows that are served already look up their own name, which spreads them evenly, and take nothing from it.
    key = F.when(F.col("_found").isNull() & F.col("parent").isNotNull(), F.col("parent")).otherwise(F.col("node"))
    both = first.withColumn("_key", key).join(few, F.col("_key") == F.col("_name"), "left")
    parent = F.coalesce("_found", F.when(F.col("_key") == F.col("parent"), F.col("_conv")))
    return both.withColumn("parent_conv_id", parent).drop("_found", "_key", "_name", "_conv")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (node, block, ids as text): the hash of each node's ids, all its blocks joined by commas."""
    name, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if name == (a, b):
                digest.update(b",")
            else:
                if name:
                    done.append({"a": name[0], "b": name[1], "ends_sha256": digest.hexdigest()})
                name, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist(done, _HASHED)
    if name:
        yield pa.RecordBatch.from_pylist([{"a": name[0], "b": name[1], "ends_sha256": digest.hexdigest()}], _HASHED)


def list_hashes(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the ``conv_id`` that end there, ascending and joined by commas.

    Ids are first listed in blocks of neighbouring ids, and a node's blocks run
    through the hash one after the other, so no list is ever held whole.
    """
    blocks = (ends.groupBy("node.a", "node.b", F.floor(F.col("conv_id") / IDS_A_ROW).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    hashes = (blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids")
              .mapInArrow(_hash_lists, "a bigint, b bigint, ends_sha256 string"))
    return hashes.select(F.struct("a", "b").alias("node"), "ends_sha256")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may name
    (``conv_id``) some that have no turn. A node is a distinct sequence of first
    ``depth`` turns, the root having none. It is named by the smallest
    conversation that begins so; ``n_convs`` counts these. ``n_leaves`` counts the
    childless nodes below, itself included, and ``saved_tokens`` sums over the
    subtree the characters of each node's last turn times its conversations but one.
    ``ends_sha256`` hashes the ids of the conversations that end at the node.

    A null turn number comes first, a null role or text is empty, and rows without
    a conversation are left out. Turns of equal number are ordered by role, then
    by text; equal rows are turns of their own. Without conversations there is no node.
    """
    work = new_work_dir(turns.sparkSession, "prefix-tree")
    paths = stored(conversation_paths(turns, work), f"{work}/paths")
    ids = paths.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.filter("conv_id is not null").select("conv_id"))
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = ids.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("node", _root()).alias("node"))
    ends = stored(ends, f"{work}/ends")

    root = ends.select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("chars"), _root().alias("node"),
                       F.lit(None).cast(paths.schema["parent"].dataType).alias("parent"))
    nodes = paths.unionAll(root).groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.max("parent").alias("parent"))
    nodes = stored(nodes, f"{work}/nodes")
    below = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    nodes = stored(nodes.join(below, "node", "left").withColumns({
        "children": F.coalesce("children", F.lit(0).cast("long")), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}), f"{work}/tree")

    leaf = F.when(F.col("children") == 0, 1).otherwise(0).cast("long")
    totals = subtree_totals(nodes.withColumn("n_leaves", leaf), ["n_leaves", "saved_tokens"])
    nothing = F.sha2(F.lit(""), 256)
    return (_with_parent_conversation(nodes.drop("saved_tokens")).join(totals, "node").join(list_hashes(ends), "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
