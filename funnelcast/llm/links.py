"""Comparing rows inside groups in tiles, and joining links into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.tables import stored


def tiled(df: DataFrame, group: list[str], row_id: Column, block_rows: int) -> DataFrame:
    """``df`` with a ``tile`` for every pair of blocks of its group, so that two rows of a group share exactly one tile
    or, within a block, the tile of that block with itself.

    Rows are spread over the group's blocks by a hash of ``row_id``. A group of
    up to ``block_rows`` rows is a single tile. Columns ``tile`` (struct) and
    ``side`` (0 for the first block, 1 for the second) are added.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")
    blocks = F.ceil(F.col("group_rows") / block_rows).cast("int")
    renamed = sizes.select(*(F.col(c).alias(f"group_{i}") for i, c in enumerate(group)), blocks.alias("blocks"))
    same = [F.col(c) == F.col(f"group_{i}") for i, c in enumerate(group)]
    block = F.pmod(F.xxhash64(F.lit("block"), row_id), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("block"), other).alias("first"), F.greatest(F.col("block"), other).alias("second")))
    return (df.join(renamed, same).withColumn("block", block).withColumn("pair", F.explode(pairs))
            .withColumn("side", (F.col("block") != F.col("pair.first")).cast("int"))
            .withColumn("tile", F.xxhash64(*group, "pair.first", "pair.second"))
            .drop("block", "blocks", *(f"group_{i}" for i in range(len(group)))))


def group_components(df: DataFrame, group: str, block_rows: int, compare: Callable[[DataFrame, int], DataFrame],
                     split: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(id, component_id) of the rows (doc_id, ...) of ``df`` that pairs linked within a ``group`` join, for groups of any size.

    ``compare`` links rows that share a ``tile``, those of ``side`` 0 with those
    of side 1, or all if there is one side. First every row meets its own block
    of the group and one row that all blocks hold. In a group of near copies this
    joins nearly all rows. What is left are groups of several blocks that are not
    yet one component. In these, rows outside the largest component meet all
    others. Where they fill more than a block, ``split`` may first deal the group
    to smaller groups that keep each linked pair together; ``compare`` is told so
    by level 2. Near copies with few other rows are not split, as they would stay
    together in every smaller group.
    """
    block = F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.col("blocks")).cast("int")
    own = F.when(F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("pivot")).where("n > 1")
    sizes = stored(sizes.select(group, "pivot", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")), "groups")
    first = (df.join(sizes, group).withColumn("at", F.explode(own)).withColumn("tile", F.xxhash64(group, "at"))
             .withColumn("side", F.lit(0)).drop("pivot", "blocks", "at"))
    links = stored(compare(first, 1), "found")
    joined = connected_components(links)
    large = stored(sizes.where("blocks > 1").select(group), "large-groups")
    if large.isEmpty():
        return joined
    names = joined.select(F.col("id").alias("joined_id"), "component_id")
    rows = (df.join(large, group, "left_semi").join(names, F.col("doc_id") == F.col("joined_id"), "left")
            .withColumn("joined", F.coalesce("component_id", "doc_id")).drop("joined_id", "component_id"))
    rows = stored(several_components(rows, group), "open-groups")
    if rows.isEmpty():
        return joined
    if split is not None:
        wide = stored(largest_components(rows, group).where(F.col("outside") > block_rows).select(group), "wide-groups")
        parts = stored(several_components(split(rows.join(wide, group, "left_semi")), group), "split-groups")
        links = links.unionByName(compare(outside_with_all(parts, group, block_rows), 2))
        rows = rows.join(wide, group, "left_anti")
    return connected_components(links.unionByName(compare(outside_with_all(rows, group, block_rows), 1)))


def several_components(df: DataFrame, group: str) -> DataFrame:
    """The rows of groups that hold more than one component (``joined``)."""
    several = df.groupBy(group).agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low < high")
    return df.join(several.select(group), group, "left_semi")


def largest_components(df: DataFrame, group: str) -> DataFrame:
    """(group, main, inside, outside): each group's largest component (``joined``) and its rows in and outside it."""
    parts = df.groupBy(group, "joined").agg(F.count(F.lit(1)).alias("n"))
    groups = parts.groupBy(group).agg(F.sum("n").alias("rows"), F.max(F.struct("n", "joined")).alias("largest"))
    return groups.select(group, F.col("largest.joined").alias("main"), F.col("largest.n").alias("inside"),
                         (F.col("rows") - F.col("largest.n")).alias("outside"))


def outside_with_all(df: DataFrame, group: str, block_rows: int) -> DataFrame:
    """Tiles in which the rows outside each group's largest component (``joined``) meet all rows of the group."""
    groups = largest_components(df, group).select(group, "main", *(
        F.ceil(F.col(rows) / block_rows).cast("int").alias(blocks) for rows, blocks in (("inside", "inner"), ("outside", "outer"))))
    inside = F.col("joined") == F.col("main")
    spread = F.xxhash64(F.lit("block"), "doc_id")
    at = F.when(inside, F.pmod(spread, F.col("inner"))).otherwise(F.col("inner") + F.pmod(spread, F.col("outer")))
    others = F.sequence(F.when(inside, F.col("inner")).otherwise(F.lit(0)), F.col("inner") + F.col("outer") - 1)
    return (df.join(groups, group).withColumn("at", at.cast("int")).withColumn("other", F.explode(others))
            .withColumn("side", (F.col("at") > F.col("other")).cast("int"))
            .withColumn("tile", F.xxhash64(group, F.least("at", "other"), F.greatest("at", "other")))
            .drop("joined", "main", "inner", "outer", "at", "other"))


def by_tile(df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None],
            schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each value of ``keys``.

    Spark deals the groups to tasks and sorts them; a task holds one group at
    a time. This avoids the fixed cost that Spark's own grouped functions have
    for each of many small groups.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            change = np.zeros(batch.num_rows - 1, bool)
            for column in columns:
                change |= column[1:] != column[:-1]
            starts = [0, *(np.flatnonzero(change) + 1), batch.num_rows]
            for start, end in zip(starts, starts[1:], strict=False):
                key = tuple(column[start] for column in columns)
                if key != last and held:
                    done = work(pa.Table.from_batches(held))
                    if done is not None:
                        yield done
                    held = []
                last = key
                held.append(batch.slice(start, end - start))
        if held:
            done = work(pa.Table.from_batches(held))
            if done is not None:
                yield done

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def stars(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (root, member) that join the same rows as a symmetric Boolean matrix does, one per member."""
    roots, members = [], []
    open_rows = linked.any(1)
    while open_rows.any():
        root = int(open_rows.argmax())
        found = np.zeros(len(linked), bool)
        found[root] = True
        frontier = np.array([root])
        while len(frontier):
            reached = linked[frontier].any(0) & ~found
            found |= reached
            frontier = np.flatnonzero(reached)
        open_rows &= ~found
        found[root] = False
        members.append(np.flatnonzero(found))
        roots.append(np.full(len(members[-1]), root))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *roots]), np.concatenate([none, *members])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id): for every id in ``links`` (a, b), the smallest id that links reach from it.

    Each round joins every node to its neighbour of lowest hash and contracts
    the graph. The hash keeps chains of ascending ids from taking a round per
    link, so the rounds grow with the logarithm of the longest chain. Nothing
    but a count reaches the driver.
    """
    def node(name: str) -> Column:
        return F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("id"))

    edges = stored(links.where("a != b").select(node("a").alias("u"), node("b").alias("v")).distinct(), "links")
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    members = both.select(F.col("u").alias("member"), F.col("u").alias("root")).distinct()
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        parent = stored(both.groupBy(F.col("u").alias("child")).agg(F.min("v").alias("parent"))
                        .where("parent < child"), "parents")

        def lifted(df: DataFrame, name: str, parent: DataFrame = parent) -> DataFrame:
            return (df.join(parent, F.col(name) == F.col("child"), "left")
                    .withColumn(name, F.coalesce("parent", name)).drop("child", "parent"))

        members = stored(lifted(members, "root"), "members")
        edges = stored(lifted(lifted(edges, "u"), "v").where("u != v").distinct(), "links")
    least = members.groupBy(F.col("root").alias("of")).agg(F.min("member.id").alias("component_id"))
    return members.join(least, F.col("root") == F.col("of")).select(F.col("member.id").alias("id"), "component_id")
