"""Removing lines, sentences or paragraphs that an earlier document, or the same one, already holds.

Texts are split into units, and each unit is reduced to a digest of its
normalised form. Every task reduces the digests it holds to their earliest
documents before anything is shuffled. The units that came later are joined
back to their documents and cut out of the original bytes.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelcast.llm.tables import read_table, stored


SENTENCE = re.compile(rb".*?[.!?]+\s+|.+", re.DOTALL)


def split_units(text: bytes, paragraphs: bool = False, sentences: bool = False) -> list[bytes]:
    """Lines with their line breaks, their sentences, or paragraphs with the blank lines after them.

    Joined they are the text.
    """
    lines = text.splitlines(keepends=True)
    if sentences:
        return [sentence for line in lines for sentence in SENTENCE.findall(line)]
    if not paragraphs:
        return lines
    units: list[list[bytes]] = []
    ended = True
    for line in lines:
        blank = not line.strip()
        if ended and not blank or not units:
            units.append([])
        units[-1].append(line)
        ended = blank
    return [b"".join(unit) for unit in units]


def unit_digest(unit: bytes) -> bytes | None:
    """16 bytes that are equal for units that differ only in case, white space or Unicode composition; None if blank."""
    words = unicodedata.normalize("NFC", unit.decode("utf-8", "surrogateescape").casefold()).split()
    if not words:
        return None
    return hashlib.blake2b(" ".join(words).encode("utf-8", "surrogateescape"), digest_size=16).digest()


def unit_digests(rows: DataFrame, paragraphs: bool, sentences: bool) -> DataFrame:
    """(row, doc_id, version, digest): every different unit of each row once."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, digests = [], []
            for i, text in enumerate(batch.column("text")):
                if text.is_valid:
                    found = set(map(unit_digest, split_units(text.as_buffer().to_pybytes(), paragraphs, sentences))) - {None}
                    source += [i] * len(found)
                    digests += found
            held = batch.select(["row", "doc_id", "version"]).take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array(digests, pa.binary())],
                                             ["row", "doc_id", "version", "digest"])

    given = rows.select("row", "doc_id", F.xxhash64("text").alias("version"), "text")
    return given.mapInArrow(split, StructType(given.schema.fields[:3]).add("digest", "binary"))


def remove_repeated_lines(docs: DataFrame, paragraphs: bool = False, keep_text: bool = False,
                          sentences: bool = False, min_words: int = 0) -> DataFrame:
    """Remove every line, sentence or paragraph that occurred before.

    Neighbouring units that occurred before form a run, which is removed only if
    it holds ``min_words`` words in all. So common short sentences can stay while
    copied passages go.

    Documents count in the order of doc_id, NULL last, and units in the order
    of the text; the first occurrence stays. Blank units stay, except inside runs of
    at least one word that ``min_words`` asks for. Returns
    (doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed) per row of
    ``docs`` (doc_id, text), where ``removed`` lists (start, size) of the removed
    runs in bytes of the original text; with ``keep_text`` also the text left.
    A NULL text is empty. Ids may be NULL or repeated.
    """
    rows = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                  .withColumn("row", F.monotonically_increasing_id()), "rows")
    units = stored(unit_digests(rows, paragraphs, sentences), "units")
    # The version makes the order of rows that share a doc_id independent of how they are stored.
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "row")
    earliest = (units.groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                .select(F.col("digest").alias("known"), F.col("first.row").alias("first_row")))
    later = (units.select("digest", "row").join(earliest, F.col("digest") == F.col("known"))
             .where("row != first_row").groupBy(F.col("row").alias("of")).agg(F.collect_list("digest").alias("later")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, later in zip(batch.column("text"), batch.column("later"), strict=True):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                seen, removed, kept, run, at = set(later.as_py() or []), [], [], [], 0
                for unit in [*split_units(text, paragraphs, sentences), None]:
                    digest = unit and unit_digest(unit)
                    # A blank unit belongs to the run around it, but does not start one.
                    if unit is not None and (digest in seen or run and digest is None and min_words):
                        run.append(unit)
                        continue
                    if run:
                        size = sum(map(len, run))
                        if sum(len(u.split()) for u in run) >= min_words:
                            removed.append({"start": at, "size": size})
                        else:
                            kept += run
                        at, run = at + size, []
                    if unit is not None:
                        kept.append(unit)
                        at += len(unit)
                        if digest is not None:
                            seen.add(digest)
                left = b"".join(kept)
                found.append((len(text), len(text) - len(left), len(removed), hashlib.sha256(left).hexdigest(),
                              removed, left.decode("utf-8", "replace"))[:5 + keep_text])
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(column, kind) for column, kind in
                                               zip(zip(*found, strict=True), kinds, strict=False))], schema.names)

    span = pa.struct([("start", pa.int64()), ("size", pa.int64())])
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span), pa.string()]
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,size:long>>"
        + ", text string" * keep_text)])
    return (rows.join(later, F.col("row") == F.col("of"), "left").select("doc_id", "text", "later")
            .mapInArrow(cut, schema))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without runs of sentences that occurred before and hold 30 words or more."""
    return remove_repeated_lines(read_table(spark, folder, "documents"), sentences=True, min_words=30)
