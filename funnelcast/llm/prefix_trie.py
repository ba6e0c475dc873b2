"""The prefix trie of many conversations: which beginnings they share, and what sharing them saves.

Identical conversations collapse into one weighted sequence first, so a
conversation that occurs a million times counts as one from then on. Sequences
that are a beginning of another one are told apart by an anti-join; what is left
are the leaves of the trie. The beginnings of the weighted sequences are then
aggregated into nodes.

A turn stands in the trie as a digest; texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.llm.tables import stored

ROOT = bytes(16)
#: Ids that are joined into one piece before the pieces of a list are put in line.
PIECE_IDS = 20_000
#: Groups over which the children of one node are spread when they look up their parent.
SPREAD = 256


def prefix_keys(conversations: DataFrame) -> DataFrame:
    """(conv_id, keys, chars): one key for every beginning of a conversation, from the empty one on.

    Equal beginnings have equal keys. ``chars`` holds the length of the last
    text of each beginning, 0 for the empty one.
    """
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for turns in batch.column("digests").to_pylist():
                path = [ROOT]
                for turn in turns:
                    path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
                keys.append(path)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(keys, pa.list_(pa.binary())), batch.column("chars")],
                ["conv_id", "keys", "chars"])

    turn = "named_struct('role', coalesce(t.role, ''), 'text', coalesce(t.text, ''))"
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.expr(f"transform(coalesce(turns, array()), t -> {turn})").alias("turns"))
    # The length of the role tells where it ends.
    digest = F.transform("turns", lambda t: F.unhex(F.sha2(F.concat_ws(
        ":", F.length(t.getField("role")).cast("string"), t.getField("role"), t.getField("text")).cast("binary"), 256)))
    chars = F.transform("turns", lambda t: F.length(t.getField("text")).cast("long"))
    return (turns.select("conv_id", digest.alias("digests"), F.concat(F.array(F.lit(0).cast("long")), chars).alias("chars"))
            .mapInArrow(chain, "conv_id long, keys array<binary>, chars array<long>"))


def list_digests(members: DataFrame) -> DataFrame:
    """(key, ends_sha256): SHA-256 of each key's ids (key, id) in ascending order, joined by commas.

    Tasks that each hold a range of keys and ids join the ids piece by piece.
    The hash of a list then reads its few pieces in order and holds one at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids = None, []

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": [key], "first": [ids[0]], "ids": [",".join(map(str, ids))]})

        for batch in batches:
            for k, i in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist(), strict=True):
                if ids and (k != key or len(ids) == PIECE_IDS):
                    yield piece()
                    ids = []
                key = k
                ids.append(i)
        if ids:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids"), strict=True):
                if k != key:
                    if running:
                        done.append((key, running.hexdigest()))
                    key, running = k, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(ids.as_buffer())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True))), ["key", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [running.hexdigest()]})

    pieces = (members.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
              .mapInArrow(join, "key binary, first long, ids string"))
    return (pieces.repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(digest, "key binary, ends_sha256 string"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """All shared and own beginnings of conversations, one row per node of their prefix trie.

    ``conversations`` has one row per conversation: conv_id and ``turns``, an
    array of structs with role and text (see ``chat_format.ordered_turns``),
    which may be empty. A node is a distinct sequence of first turns; the root is
    the empty one. Returns

    * conv_id: the smallest id of the conversations that begin this way,
    * depth, parent_conv_id (NULL for the root),
    * n_convs: conversations that begin this way; n_children; n_leaves below it,
    * saved_tokens: characters not processed again if each shared turn in its
      subtree is processed once,
    * ends_sha256: digest of the ids of the conversations that end here.

    A NULL role, text or array is empty. Rows without a conv_id are left out; a
    conv_id that occurs twice counts twice. Without conversations there are no nodes.
    """
    paths = stored(prefix_keys(conversations), "paths")
    sequences = (paths.groupBy("keys", "chars").agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("first"))
                 .withColumn("key", F.element_at("keys", -1)))
    sequences = stored(sequences, "sequences")
    inner = (sequences.select(F.explode(F.slice("keys", F.lit(1), F.size("keys") - 1)).alias("key")).distinct())
    leaves = sequences.join(inner, "key", "left_anti").withColumn("leaf", F.lit(1))
    others = sequences.join(inner, "key", "left_semi").withColumn("leaf", F.lit(0))
    steps = stored(leaves.union(others).select(
        "first", "weight", "leaf", "keys", F.posexplode(F.arrays_zip("keys", "chars")).alias("depth", "step"))
        .select("first", "weight", "leaf", "depth", F.col("step.keys").alias("key"), F.col("step.chars").alias("chars"),
                F.when(F.col("depth") > 0, F.get("keys", F.col("depth") - 1)).alias("parent")), "steps")
    # A node belongs to the leaf with the smallest id below it, so that it is added up once.
    nodes = (steps.groupBy("key", "parent", "depth", "chars")
             .agg(F.min("first").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
                  F.min(F.when(F.col("leaf") == 1, F.col("first"))).alias("owner"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
             .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(SPREAD))))
    nodes = stored(nodes, "nodes")

    own = nodes.select(F.col("owner").alias("first"), "depth", "saved")
    below = Window.partitionBy("first").orderBy(F.desc("depth"))
    saved = (steps.where("leaf = 1").select("first", "depth", "key").join(own, ["first", "depth"], "left")
             .select("key", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved"))
             .groupBy("key").agg(F.sum("saved").alias("saved_tokens")))
    # Children look up their parent in parts, so that a node with very many children is no single task's work.
    families = nodes.where("depth > 0").groupBy("parent", "part").agg(F.count(F.lit(1)).alias("children"))
    children = families.groupBy(F.col("parent").alias("key")).agg(F.sum("children").alias("n_children"))
    parents = families.join(nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")),
                            "parent").select("parent", "part", "parent_conv_id")
    ends = list_digests(paths.select(F.element_at("keys", -1).alias("key"), F.col("conv_id").alias("id")))
    return (nodes.join(parents, ["parent", "part"], "left").join(children, "key", "left").join(saved, "key", "left")
            .join(ends, "key", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
