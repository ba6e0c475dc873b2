"""Removing passages that occur more than once, found by hashes of phrases and confirmed by fingerprints.

1. Texts are cut into phrases at places that their own bytes determine, so
   that equal passages are cut alike.
2. Every place where a phrase starts gets a hash of its next ``DEPTH`` phrases.
   Each shard of documents sends its different hashes once, so no frequent
   passage gathers in one task, and a hash that occurs twice is repeated.
3. Every passage of ``length`` bytes holds ``DEPTH`` whole phrases that any copy
   has too, so only passages at repeated hashes need a check. They are
   compared over their full length by 64-bit fingerprints, again one entry
   per shard and passage.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from funnelcast.llm.fingerprints import AT_ONCE, BASE, Fingerprints, mixed
from funnelcast.llm.links import by_tile
from funnelcast.llm.tables import read_table, stored

LENGTH = 200
#: Phrases end at the lowest of any ``REACH`` neighbouring hashes of ``GRAM`` bytes, so none is longer than ``REACH``.
REACH, GRAM = 32, 8
DEPTH = 3
SHARD_BYTES = 2 << 20
LEAST_BUCKETS, BUCKET_ENTRIES = 64, 2_000_000
#: Stands between documents; it never occurs in UTF-8.
BETWEEN = b"\xff"


class Shard:
    """Documents of one shard as one run of bytes."""

    def __init__(self, body: bytes, sizes: np.ndarray):
        self.text = np.frombuffer(body, np.uint8)
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes

    def passage_starts(self, length: int) -> np.ndarray:
        """Whether a passage of ``length`` bytes that stays in its document starts at each byte."""
        change = np.zeros(len(self.text) + 1, np.int8)
        long = self.ends - self.starts >= length
        change[self.starts[long]] = 1
        change[self.ends[long] - length + 1] = -1
        return np.cumsum(change[:-1], dtype=np.int8).astype(bool)


def cuts(text: np.ndarray) -> np.ndarray:
    """Where phrases start: the places whose hash is the lowest of some ``REACH`` neighbours."""
    grams = np.ndarray(len(text) - GRAM + 1, "<u8", text.tobytes(), strides=(1,))
    value = np.empty(len(grams), np.uint32)
    for i in range(0, len(grams), AT_ONCE):
        value[i:i + AT_ONCE] = mixed(grams[i:i + AT_ONCE] * np.uint64(BASE)) >> np.uint64(32)

    def over_reach(x: np.ndarray, choose: np.ufunc) -> np.ndarray:
        width = 1
        while width < REACH:
            x = choose(x[:-width], x[width:])
            width *= 2
        return x

    if len(value) < REACH:
        return np.empty(0, np.int64)
    lowest = over_reach(value, np.minimum)
    around = np.concatenate([np.zeros(REACH - 1, np.uint32), lowest, np.zeros(REACH - 1, np.uint32)])
    return np.flatnonzero(over_reach(around, np.maximum) == value)


def phrase_hashes(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases start in a shard, and a hash of the next ``DEPTH`` phrases from each."""
    at = cuts(shard.text)
    if len(at) <= DEPTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    phrases = Fingerprints(shard.text).of(at, np.append(at[1:], len(shard.text)))
    # The last phrases of a shard wrap around; no passage holds them whole.
    hashes = np.zeros(len(at), np.uint64)
    for _ in range(DEPTH):
        hashes = mixed(np.roll(hashes, -1) * np.uint64(BASE) + phrases)
    return at, hashes


def passages_to_check(shard: Shard, at: np.ndarray, repeated: np.ndarray, skip: np.ndarray, length: int) -> np.ndarray:
    """Starts of passages whose common phrases are repeated, outside documents to ``skip``."""
    good = shard.passage_starts(length)
    for i in np.flatnonzero(skip):
        good[shard.starts[i]:shard.ends[i]] = False
    start = np.flatnonzero(good)
    if not len(at):
        return start
    # Copies of a passage agree on all cuts except near its ends.
    first = np.searchsorted(at, start + REACH - 1)
    return start[repeated[np.minimum(first, len(at) - 1)]]


def deal(shard_id: int, entries: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """A shard's different entries by bucket, and which of them it holds more than once."""
    entry, count = np.unique(entries, return_counts=True)
    edges = np.searchsorted(entry >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64) * np.uint64(
        (1 << 32) // buckets))
    for bucket, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
        if end > start:
            yield bucket, shard_id, entry[start:end].tobytes(), np.packbits(count[start:end] > 1).tobytes()


DEALT = "bucket int, shard long, entries binary, several binary"


def merge_entries(dealt: DataFrame) -> DataFrame:
    """(shard, found): per shard, the entries of each bucket that occur more than once in all shards."""
    def merge(bucket: pa.Table) -> pa.RecordBatch | None:
        parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in bucket.column("entries")]
        several = [p[np.unpackbits(np.frombuffer(s.as_buffer(), np.uint8), count=len(p)).astype(bool)]
                   for p, s in zip(parts, bucket.column("several"), strict=True)]
        merged = np.sort(np.concatenate(parts + several))
        repeated = merged[1:][merged[1:] == merged[:-1]]
        if not len(repeated):
            return None
        found = []
        for part in parts:
            place = np.minimum(np.searchsorted(repeated, part), len(repeated) - 1)
            found.append(np.packbits(repeated[place] == part).tobytes())
        return pa.RecordBatch.from_arrays([bucket.column("shard").combine_chunks(), bucket.column("bucket").combine_chunks(),
                                           pa.array(found, pa.binary())], ["shard", "bucket", "bits"])

    merged = by_tile(dealt, ["bucket"], merge, "shard long, bucket int, bits binary")
    return merged.groupBy(F.col("shard").alias("of")).agg(F.collect_list(F.struct("bucket", "bits")).alias("found"))


def repeated_entries(entries: np.ndarray, found: list[dict] | None, buckets: int) -> np.ndarray:
    """Which of a shard's entries were found repeated; the counterpart of ``deal``."""
    if not found:
        return np.zeros(len(entries), bool)
    bits = {f["bucket"]: f["bits"] for f in found}
    entry, place = np.unique(entries, return_inverse=True)
    edges = np.searchsorted(entry >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64) * np.uint64(
        (1 << 32) // buckets))
    marks = np.zeros(len(entry), bool)
    for bucket, packed in bits.items():
        start, end = edges[bucket], edges[bucket + 1]
        marks[start:end] = np.unpackbits(np.frombuffer(packed, np.uint8), count=end - start)
    return marks[place]


def shard_documents(docs: DataFrame) -> DataFrame:
    """Documents gathered into shards: (shard, doc_ids, sizes, digests, size, body), the body compressed."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0

        def packed() -> pa.RecordBatch:
            body = BETWEEN.join([*texts, b""])
            each = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([int.from_bytes(os.urandom(8)) >> 1]), pa.ListArray.from_arrays([0, len(each)], each),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                 pa.array([[hashlib.sha256(t).digest() for t in texts]], pa.list_(pa.binary())),
                 pa.array([len(body)]), pa.array([pa.compress(body, "zstd", asbytes=True)], pa.binary())],
                ["shard", "doc_ids", "sizes", "digests", "size", "body"])

        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                if texts and held + len(text) > SHARD_BYTES:
                    yield packed()
                    ids, texts, held = [], [], 0
                ids.append(batch.column("doc_id").slice(i, 1))
                texts.append(text)
                held += len(text)
        if texts:
            yield packed()

    schema = StructType().add("shard", "long").add("doc_ids", ArrayType(docs.schema["doc_id"].dataType))
    rest = StructType.fromDDL("sizes array<long>, digests array<binary>, size long, body binary")
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(gather, StructType([*schema, *rest]))


def equal_documents(shards: DataFrame, length: int) -> DataFrame:
    """(shard, copies): per shard, the places of documents of at least ``length`` bytes whose whole text occurs again.

    ``first`` marks the one that stands for all of its copies.
    """
    one = (shards.select("shard", F.posexplode(F.arrays_zip("digests", "sizes")).alias("place", "doc"))
           .where(F.col("doc.sizes") >= length).select("shard", "place", F.col("doc.digests").alias("digest")))
    groups = (one.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("shard").alias("first_shard"))
              .where("n > 1"))
    again = one.join(groups, "digest")
    place = again.where("shard = first_shard").groupBy("digest").agg(F.min("place").alias("first_place"))
    return (again.join(place, "digest").groupBy(F.col("shard").alias("copied"))
            .agg(F.collect_list(F.struct("place", ((F.col("shard") == F.col("first_shard"))
                                                   & (F.col("place") == F.col("first_place"))).alias("first")))
                 .alias("copies")))


def each_shard(df: DataFrame, work: Callable[[dict, Shard], Iterator[tuple]],
               schema: str | StructType) -> DataFrame:
    """Apply ``work`` to every row of a table of shards and its unpacked text."""
    parsed = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = parsed.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(parsed)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                body = pa.decompress(row.pop("body"), row["size"], "zstd", asbytes=True)
                out = list(zip(*work(row, Shard(body, np.array(row["sizes"], np.int64))), strict=True))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, arrow.field(name).type) for column, name in zip(out, names, strict=True)],
                        names)

    return df.mapInArrow(run, parsed)


def spans_of(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes covered by passages at ascending ``starts``."""
    if not len(starts):
        return starts, starts
    new = np.flatnonzero(np.diff(starts) > length) + 1
    return starts[np.append(0, new)], starts[np.append(new - 1, len(starts) - 1)] + length


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, keep_text: bool = False) -> DataFrame:
    """Remove every byte that a repeated passage of ``length`` bytes covers.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed) per row
    of ``docs`` (doc_id, text), where ``removed`` lists (start, size) of the removed
    runs in bytes of the original text; with ``keep_text`` also the text left,
    without characters that a removal cut apart. Passages are judged on the
    input, may overlap, and do not cross documents. A NULL text is empty. Ids may be NULL,
    repeated and of any type: they are only passed on.

    ``length`` must be at least 190, so that every passage holds ``DEPTH`` common phrases.
    """
    if length < GRAM + 2 * (REACH - 1) + (DEPTH + 1) * REACH - 1:
        raise ValueError("passages of this length may hold too few phrases")
    shards = stored(shard_documents(docs), "shards")
    total = shards.agg(F.sum("size")).first()[0] or 0
    buckets = LEAST_BUCKETS
    while buckets * BUCKET_ENTRIES * REACH // 2 < total:
        buckets *= 2

    def send_hashes(row: dict, shard: Shard) -> Iterator[tuple]:
        yield from deal(row["shard"], phrase_hashes(shard)[1], buckets)

    phrases = stored(merge_entries(each_shard(shards.drop("digests", "doc_ids"), send_hashes, DEALT)), "phrases")
    copies = stored(equal_documents(shards, length), "copies")
    known = (shards.drop("digests").join(phrases, F.col("shard") == F.col("of"), "left").drop("of")
             .join(copies, F.col("shard") == F.col("copied"), "left").drop("copied"))

    def candidates(row: dict, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Passages to check with their fingerprints; which documents are copies, and which stand for theirs."""
        at, hashes = phrase_hashes(shard)
        copy, first = np.zeros((2, len(shard.starts)), bool)
        for c in row["copies"] or []:
            copy[c["place"]] = True
            first[c["place"]] = c["first"]
        start = passages_to_check(shard, at, repeated_entries(hashes, row["found"], buckets), copy & ~first, length)
        return start, Fingerprints(shard.text).of(start, start + length), copy, first

    def send_passages(row: dict, shard: Shard) -> Iterator[tuple]:
        start, print_, _, first = candidates(row, shard)
        # A document that stands for its copies counts as several.
        again = np.repeat(first, shard.ends - shard.starts + 1)[start]
        yield from deal(row["shard"], np.concatenate([print_, print_[again]]), buckets)

    passages = stored(merge_entries(each_shard(known.drop("doc_ids"), send_passages, DEALT)), "passages")

    def cut_out(row: dict, shard: Shard) -> Iterator[tuple]:
        start, print_, copy, _ = candidates(row, shard)
        start = start[repeated_entries(print_, row["checked"], buckets)]
        edges = np.searchsorted(start, np.append(shard.starts, len(shard.text)))
        for i, doc_id in enumerate(row["doc_ids"]):
            a, b = int(shard.starts[i]), int(shard.ends[i])
            text = shard.text[a:b].tobytes()
            begin, end = ([0], [b - a]) if copy[i] else (x - a for x in spans_of(start[edges[i]:edges[i + 1]], length))
            left = b"".join(text[p:q] for p, q in zip([0, *end], [*begin, b - a], strict=True))
            removed = [{"start": int(p), "size": int(q - p)} for p, q in zip(begin, end, strict=True)]
            out = (doc_id, b - a, b - a - len(left), len(removed), hashlib.sha256(left).hexdigest(), removed)
            yield (*out, "".join(text[p:q].decode("utf-8", "ignore") for p, q in
                                 zip([0, *end], [*begin, b - a], strict=True))) if keep_text else out

    checked = passages.select(F.col("of"), F.col("found").alias("checked"))
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,size:long>>"
        + ", text string" * keep_text)])
    return each_shard(known.join(checked, F.col("shard") == F.col("of"), "left").drop("of"), cut_out, schema)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 200 bytes or more that occur again anywhere."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
