"""Near-duplicate documents by an inverted join over MinHash coordinates.

A document is the set of its word shingles. Its signature has one minimum per
hash function; two documents agree in each coordinate with a chance equal to
the Jaccard similarity of their sets. Documents are posted under their
(coordinate, value) pairs, and pairs of documents that share a posting have
their agreeing coordinates counted.

Two rules save work without losing a pair. Prefix: all documents order their
values alike, the rarest first. A pair that agrees in at least ``m`` of ``n``
coordinates agrees in one of the first n - m + 1 of this order, so only those
are posted. Skip: a pair counts only in the first posting that it shares.

A frequent shingle would bring many unlike documents under one posting. As
their common value comes last, they are posted under it only if they have few
others. A posting that still holds many unlike documents is split by the second
value on which a pair agrees.

Pairs above the match threshold join documents into clusters of candidates.
The full shingle sets of a cluster's members are then compared, and only
pairs whose sets are similar enough become links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.fingerprints import BYTE_VALUES, Fingerprints, mixed
from funnelcast.llm.links import by_tile, group_components, stars
from funnelcast.llm.tables import in_parts, read_table, stored

#: Bytes that part words, and what a byte counts for when A to Z are read as a to z.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
COORDINATES = 32
#: At a similarity of 0.8 a pair agrees in 25.6 of 32 coordinates on average, and in fewer than 16 once in 50,000 pairs.
MATCHES = 16
#: Documents are posted under their first values, one of which every pair with enough matches shares.
POSTED = COORDINATES - MATCHES + 1
#: Values of more documents than this are put in order of frequency, behind all others.
COMMON = 128
BLOCK_ROWS = 512
#: Columns of the membership matrix of shingles that are multiplied at once.
STRIPE = 8192

_random = np.random.default_rng(20240229)
MULTIPLIERS = _random.integers(1 << 63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(1 << 63, size=COORDINATES, dtype=np.uint64)
POSITIONS = _random.integers(1 << 63, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of a whole text, in ASCII lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = BLANK[data]
    change = np.flatnonzero(space[1:] != space[:-1])
    return Fingerprints(data, LOWER_VALUES).of(change[::2], change[1::2])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the different shingles of a whole text; one shingle of all words if it has fewer."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total += mixed(hashes[i:i + len(total)] + POSITIONS[i % 16] * np.uint64(i // 16 + 1))
    return np.unique(mixed(total + np.uint64(width)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of the set under each hash function, as 32-bit numbers."""
    lowest = [(part * MULTIPLIERS[:, None] + OFFSETS[:, None]).min(1)
              for part in np.split(shingles, range(STRIPE, len(shingles), STRIPE))]
    return (np.min(lowest, 0) >> np.uint64(32)).astype(np.uint32)


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, print, signature); equal sets have equal prints, empty ones neither print nor signature."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            size, prints, signatures = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), words)
                size.append(len(found))
                prints.append(np.array([mixed(found + np.uint64(s)).sum() for s in (1, 2)]).tobytes()
                              if len(found) else None)
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "print", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, print binary, signature binary")


def values_at(coordinates: Column) -> Column:
    """A row (coordinate, value) for each of ``coordinates`` of a signature; equal values at one coordinate are equal numbers."""
    return F.explode(F.transform(coordinates, lambda c: F.struct(
        c.alias("coordinate"), F.xxhash64(c, F.substring("signature", c * 4 + 1, F.lit(4))).alias("value"))))


def rarest_first(sets: DataFrame) -> DataFrame:
    """``sets`` (set_id, signature, ...) with ``order``: the first ``POSTED`` + 1 coordinates by how common their values are."""
    every = F.sequence(F.lit(0), F.lit(COORDINATES - 1))
    values = sets.select("set_id", values_at(every).alias("at")).select("set_id", "at.*")
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > COMMON)
    held = (values.join(common, "value").groupBy("set_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("coordinate", "n"))).alias("common")))
    ranked = F.sort_array(F.transform(every, lambda c: F.struct(
        F.coalesce(F.try_element_at("common", c), F.lit(0)).alias("n"), c.alias("coordinate"))))
    return (sets.join(held, "set_id", "left")
            .withColumn("order", F.slice(ranked.getField("coordinate"), 1, POSTED + 1)).drop("common"))


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """(id, component_id): clusters that join the documents of every pair agreeing in at least ``MATCHES`` coordinates."""
    ordered = stored(rarest_first(sets), "ordered")
    posted = (ordered.select("doc_id", values_at(F.slice("order", 1, POSTED)).alias("at"))
              .select("doc_id", F.col("at.value").alias("posting"), F.col("at.coordinate").alias("coordinate")))
    signatures = ordered.select(F.col("doc_id").alias("signed"), "signature", F.col("order").cast("array<tinyint>").alias("order"))

    def split(rows: DataFrame) -> DataFrame:
        """Post again under each value that can be the second one on which a pair agrees."""
        later = F.slice("order", F.array_position("order", F.col("coordinate")).cast("int") + 1, POSTED + 1)
        return (rows.join(ordered.withColumnRenamed("doc_id", "signed"), F.col("doc_id") == F.col("signed"))
                .where(F.array_contains("order", F.col("coordinate")))
                .select("doc_id", "joined", "posting", values_at(later).alias("at"))
                .select("doc_id", "joined", F.xxhash64("posting", "at.value").alias("posting"), "at.coordinate"))

    def count(posting: pa.Table, level: int) -> pa.RecordBatch | None:
        ids, side = posting.column("doc_id").to_numpy(), posting.column("side").to_numpy()
        if len(ids) < 2:
            return None
        lines = np.frombuffer(b"".join(posting.column("signature").to_pylist()), "<u4").reshape(len(ids), -1)
        order = posting.column("order").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        listed = np.zeros(lines.shape, bool)
        np.put_along_axis(listed, order[:, :POSTED].astype(np.int64), True, 1)
        first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(first) or not len(second):
            first = second = np.arange(len(ids))
        same = lines[first][:, None] == lines[second]
        found = same.sum(2, dtype=np.uint8) >= MATCHES
        if level == 1:
            before = slice(posting.column("coordinate")[0].as_py())
            found &= ~(same[..., before] & listed[first][:, None, before] & listed[second][:, before]).any(2)
        near = np.zeros((len(ids), len(ids)), bool)
        near[np.ix_(first, second)] = found
        near |= near.T
        np.fill_diagonal(near, False)
        root, member = stars(near)
        return pa.RecordBatch.from_arrays([pa.array(ids[root]), pa.array(ids[member])], ["a", "b"])

    def compare(shared: DataFrame, level: int) -> DataFrame:
        signed = shared.select("doc_id", "coordinate", "tile", "side").join(signatures, F.col("doc_id") == F.col("signed"))
        return by_tile(signed.drop("signed"), ["tile"], lambda posting: count(posting, level), "a long, b long")

    return group_components(posted, "posting", BLOCK_ROWS, compare, split)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs have 100 * intersection >= percent * union, as a symmetric Boolean matrix."""
    size = np.array([len(s) for s in sets])
    _, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(which, kind="stable")
    which, owner = which[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(which[-1]) + 1, STRIPE):
        rows = slice(*np.searchsorted(which, [start, start + STRIPE]))
        held = np.zeros((len(sets), STRIPE), np.float32)
        held[owner[rows], which[rows] - start] = 1
        common += (held @ held.T).astype(np.int64)
    near = 100 * common >= percent * (size[:, None] + size - common)
    np.fill_diagonal(near, False)
    return near


def confirmed_components(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, component_id) of documents joined by pairs with similar sets inside a cluster (id, cluster)."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [shingle_set(text.as_py(), words).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("cluster"),
                                              pa.array(found, pa.binary())], ["doc_id", "cluster", "shingles"])

    # Clusters grow with the documents; a merge join keeps the plan the same at every size.
    members = (docs.select(F.col("doc_id").cast("long"), "text")
               .join(clusters.hint("merge"), F.col("doc_id") == F.col("id"))
               .select("doc_id", "cluster", "text")
               .mapInArrow(shingles, "doc_id long, cluster long, shingles binary"))
    members = stored(members, "shingles")

    def confirm(cluster: pa.Table) -> pa.RecordBatch | None:
        ids = cluster.column("doc_id").to_numpy()
        if len(ids) < 2:
            return None
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cluster.column("shingles")]
        root, member = stars(similar_sets(sets, percent))
        return pa.RecordBatch.from_arrays([pa.array(ids[root]), pa.array(ids[member])], ["a", "b"])

    def compare(shared: DataFrame, level: int) -> DataFrame:
        return by_tile(shared.select("doc_id", "shingles", "tile"), ["tile"], confirm, "a long, b long")

    return group_components(members, "cluster", BLOCK_ROWS, compare)


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of near-duplicate documents: (doc_id, n_shingles, component_id, kept).

    Two documents are linked if their sets of ``words``-word shingles (ASCII
    case ignored, words parted by ASCII white space) share at least ``percent``
    percent of their union. ``component_id`` is the smallest doc_id that links
    reach; that document is kept. A document without words links with nothing.
    Rows that share a doc_id are taken as linked; a NULL doc_id links with
    nothing and is kept.
    """
    sets = stored(describe_sets(docs, words), "sets")
    usable = sets.where("doc_id is not null and print is not null")
    # Equal sets form one class; only its smallest doc_id is compared further.
    classes = usable.groupBy("print").agg(F.min("doc_id").alias("class_id"))
    chosen = stored(usable.join(classes, (usable.print == classes.print) & (F.col("doc_id") == F.col("class_id")))
                    .select("doc_id", "signature").dropDuplicates(["doc_id", "signature"])
                    .withColumn("set_id", F.monotonically_increasing_id()), "classes")
    clusters = candidate_clusters(chosen).withColumnRenamed("component_id", "cluster")
    linked = confirmed_components(docs, clusters, words, percent).select(F.col("id").alias("linked_id"), "component_id")
    reached = (classes.join(linked, F.col("class_id") == F.col("linked_id"), "left")
               .select(F.col("print").alias("of"), F.coalesce("component_id", "class_id").alias("reached")))
    component = F.coalesce("reached", "doc_id")
    return (sets.join(reached, F.col("print") == F.col("of"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents over shingles of four words."""
    return link_documents(read_table(spark, folder, "documents"), words=4)
