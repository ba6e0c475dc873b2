"""Near-duplicate vectors and exact nearest vectors.

Near duplicates are found with products of tiles of vectors rounded to 8-bit
integers. Each vector's rounding error is known, so every product comes with a
bound; only pairs that may reach the threshold are computed again in double
precision.

The exact search keeps a k-d tree per shard of the vectors. A query visits
the boxes of a tree in the order of the highest inner product they allow and
stops when no box can improve its results.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.llm.links import by_tile, connected_components, stars, tiled
from funnelcast.llm.tables import read_table, stored

BLOCK_ROWS = 2048
STRIPE = 512
SHARD_ROWS = 50_000
LEAST_SHARDS = 24
LEAF_ROWS = 64


def finite(vector: Column) -> Column:
    """Whether a vector is given and holds only finite numbers."""
    def good(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, good), F.lit(False)) & (F.size(vector) > 0)


def matrix(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = table.column(name).combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1).astype(kind)


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit forms of unit vectors, their scales, and the length of each vector's rounding error."""
    scale = np.abs(unit).max(1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1) + 1e-9


def similar_rows(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``threshold``, as a Boolean matrix.

    With a = a' + e and b = b' + f, the product a.b differs from a'.b' by at
    most |e| |b'| + |f| |a|, where |a| = 1 and |b'| <= 1 + |f|.
    """
    norm = [np.sqrt((x * x).sum(1)) for x in (a, b)]
    (qa, sa, ea), (qb, sb, eb) = (rounded(x / n[:, None]) for x, n in zip((a, b), norm, strict=True))
    # Products of 8-bit numbers are whole and small, so single precision holds their sums exactly up to 1040 dimensions.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    near = np.zeros((len(a), len(b)), bool)
    right = qb.T.astype(exact)
    for start in range(0, len(a), STRIPE):
        rows = slice(start, start + STRIPE)
        about = (qa[rows].astype(exact) @ right) * sa[rows, None] * sb
        i, j = np.nonzero(about + ea[rows, None] * (1 + eb) + eb >= threshold - 1e-6)
        for part in range(0, len(i), 1 << 16):
            p, q = i[part:part + (1 << 16)] + start, j[part:part + (1 << 16)]
            near[p, q] = np.einsum("ij,ij->i", a[p], b[q]) / (norm[0][p] * norm[1][q]) >= threshold
    return near


def link_vectors(vectors: DataFrame, threshold: float = 0.98, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Near duplicates among vectors of one label: (vec_id, n_links, component_id, kept).

    ``vectors`` holds vec_id, embedding and label. Rows are compared if their
    labels are equal and not NULL and their vectors equally long. A NULL or zero
    vector, or one with a NULL or non-finite number, links with nothing. Ids
    should be unique; a NULL id links with nothing.

    All pairs of a label are compared, tile by tile, so the work grows with the
    square of the label's size; what is passed on is one count per row and tile
    and one link per joined row.
    """
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
              .where(F.exists("embedding", lambda x: x != 0))
              .select("vec_id", F.struct("label", F.size("embedding").alias("length")).alias("group"),
                      F.col("embedding").cast("array<double>").alias("vector"))
              .withColumn("group", F.xxhash64("group.label", "group.length")))

    def compare(tile: pa.Table) -> pa.RecordBatch | None:
        ids, side = tile.column("vec_id").to_numpy(), tile.column("side").to_numpy()
        vector = matrix(tile, "vector", np.float64)
        # Very large or small numbers would leave the range of squares.
        vector = vector / np.abs(vector).max(1, keepdims=True)
        first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if len(second):
            part = similar_rows(vector[first], vector[second], threshold)
            near = np.zeros((len(ids), len(ids)), bool)
            near[np.ix_(first, second)] = part
            near |= near.T
        elif tile.column("within")[0].as_py():
            near = similar_rows(vector, vector, threshold)
            near |= near.T
            np.fill_diagonal(near, False)
        else:
            return None
        root, member = stars(near)
        linked_to = ids.copy()
        linked_to[member] = ids[root]
        keep = near.any(1)
        return pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(near.sum(1)[keep]),
                                           pa.array(linked_to[keep])], ["a", "n", "b"])

    tiles = tiled(usable, ["group"], F.col("vec_id"), block_rows)
    tiles = tiles.withColumn("within", F.col("pair.first") == F.col("pair.second")).drop("pair", "group")
    found = stored(by_tile(tiles, ["tile"], compare, "a long, n long, b long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    linked = connected_components(found.select("a", "b")).join(counts, "id")
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select("vec_id").join(linked, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


class Tree:
    """A k-d tree over the rows of a whole-number matrix, with the tight bounding box of every node."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.ids, self.rows = ids, rows
        self.children: list[tuple[int, int] | None] = []
        self.held: list[np.ndarray] = []
        low, high = [], []
        todo = [(np.arange(len(ids)), -1, 0)]
        while todo:
            held, parent, side = todo.pop()
            here = len(self.held)
            if parent >= 0:
                first, second = self.children[parent] or (0, 0)
                self.children[parent] = (here, second) if side == 0 else (first, here)
            low.append(rows[held].min(0))
            high.append(rows[held].max(0))
            self.held.append(held)
            self.children.append(None)
            widest = int((high[-1] - low[-1]).argmax())
            if len(held) > leaf_rows and high[-1][widest] > low[-1][widest]:
                half = len(held) // 2
                order = np.argpartition(rows[held, widest], half)
                todo += [(held[order[:half]], here, 0), (held[order[half:]], here, 1)]
        self.low, self.high = np.array(low), np.array(high)

    def search(self, query: np.ndarray, own_id: int, k: int, least: float) -> list[tuple[float, int]]:
        """Up to ``k`` (score, id) with the highest inner products of at least ``least``; ties to smaller ids."""
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        best: list[tuple[float, int]] = []
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            held = self.held[node]
            scores = self.rows[held] @ query
            good = np.flatnonzero((scores >= least) & (self.ids[held] != own_id))
            if len(good):
                best = heapq.nsmallest(k, best + [(-s, i) for s, i in zip(scores[good], self.ids[held[good]],
                                                                         strict=True)])
                if len(best) == k:
                    least = max(least, -best[-1][0])
        return [(-score, i) for score, i in best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows: (query_id, rank, vec_id, score).

    Components x become floor(scale * x); scores are exact while sums stay
    below 2^53. Ties go to the smaller vec_id. Vectors that are NULL, empty or
    hold a NULL or non-finite number take no part, nor do rows without an id;
    vectors of different lengths are never compared.

    Each query first searches one shard; the k-th score found there is the
    bound with which it enters all others.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")))
                  .select("vec_id", whole.alias("vector"), F.size("embedding").alias("length"),
                          is_query.alias("asked")), "whole-vectors")
    shards = max(LEAST_SHARDS, -(-rows.count() // SHARD_ROWS))
    home = F.pmod(F.xxhash64(F.lit("shard"), "vec_id"), F.lit(shards)).cast("int")
    data = rows.select("vec_id", "vector", "length", home.alias("shard"), F.lit(None).cast("double").alias("least"))
    asked = rows.where("asked").select("vec_id", "vector", "length")

    def search(shard: pa.Table) -> pa.RecordBatch | None:
        least = shard.column("least").to_numpy(zero_copy_only=False)
        ids, vector = shard.column("vec_id").to_numpy(), matrix(shard, "vector", np.float64)
        queries = np.flatnonzero(~np.isnan(least))
        held = np.flatnonzero(np.isnan(least))
        if not len(queries) or not len(held):
            return None
        tree = Tree(ids[held], vector[held])
        found = [(ids[q], i, s) for q in queries for s, i in tree.search(vector[q], ids[q], k, least[q])]
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                           pa.array([f[1] for f in found], pa.int64()),
                                           pa.array([int(f[2]) for f in found], pa.int64())],
                                          ["query_id", "vec_id", "score"])

    def answers(queries: DataFrame) -> DataFrame:
        return by_tile(data.unionByName(queries), ["shard", "length"], search,
                       "query_id long, vec_id long, score long")

    # A finite lower bound marks queries; every possible score is above the lowest one.
    first = stored(answers(asked.withColumn("shard", home).withColumn("least", F.lit(-1e300))), "first-answers")
    bound = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth"))
    bounded = (asked.join(bound, asked.vec_id == bound.query_id, "left")
               .withColumn("least", F.when(F.col("n") >= k, F.col("kth").cast("double")).otherwise(F.lit(-1e300)))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
               .select("vec_id", "vector", "length", "shard", "least"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(answers(bounded)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings of equal label, at a cosine of 0.98."""
    return link_vectors(read_table(spark, folder, "embeddings"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings to every fiftieth."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
