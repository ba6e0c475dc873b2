"""Packing tokenised documents into training sequences of fixed capacity.

Only the lengths of the pieces decide how well they pack, and there are at
most ``capacity`` different lengths. The plan is therefore made on the
histogram of lengths, once for all documents: pieces above a third of the
capacity are matched in pairs, each with the largest partner that fits, and
smaller pieces go into the tightest gap left. Spark numbers the pieces of
each length and looks up the place of every number in the plan.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcast.llm.tables import in_parts, read_table, stored

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: Pieces of one length are numbered in so many groups side by side.
NUMBERING_GROUPS = 64
#: How the byte-level vocabulary splits text. The second form has no lookahead, which makes it faster;
#: both agree on texts without two white-space characters in a row.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT_SINGLE_SPACES = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"

_encoders: dict = {}


def token_encoder(tokenizer_dir: str):
    """A function from text to the ids of the 50k byte-level vocabulary; added tokens in a text get their own ids."""
    if tokenizer_dir not in _encoders:
        import tiktoken

        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
            added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
        general, fast = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)
                         for name, pattern in (("general", SPLIT), ("fast", SPLIT_SINGLE_SPACES)))
        two_spaces = re.compile(r"[\s\x1c-\x1f\x85]{2}")
        # tiktoken fails on several 100,000 blanks in a row; the slower library with the same ids does not.
        long_blank = re.compile(r"[\s\x1c-\x1f\x85]{100000}")

        @functools.cache
        def patient() -> Tokenizer:
            return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))

        def encode(text: str) -> list[int]:
            if len(text) >= 100_000 and long_blank.search(text):
                return patient().encode(text, add_special_tokens=False).ids
            encoding = general if two_spaces.search(text) else fast
            if any(token in text for token in added):
                return encoding.encode(text, allowed_special="all")
            return encoding.encode_ordinary(text)

        _encoders[tokenizer_dir] = encode
    return _encoders[tokenizer_dir]


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones, after a first one that may be shorter."""
    first = n % capacity
    return [first] * (first > 0) + [capacity] * (n // capacity)


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut documents longer than ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32) and, with ``keep_ids``,
    the ids themselves. Every document ends with id 0; a NULL or empty text is
    that id alone.
    """
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_dir)
        for batch in in_parts(batches):
            rows: dict[str, list] = defaultdict(list)
            source = []
            for i, text in enumerate(batch.column("text")):
                ids = np.array(encode(text.as_py() or "") + [END_OF_DOCUMENT], "<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                    part = ids[start:start + length]
                    source.append(i)
                    for name, value in (("piece", piece), ("start", start), ("length", length),
                                        ("ids_crc32", zlib.crc32(part.tobytes()))):
                        rows[name].append(value)
                    if keep_ids:
                        rows["ids"].append(part.astype("i4"))
                    start += length
            if source:
                columns = [batch.column("doc_id").take(pa.array(source)), pa.array(rows["piece"], pa.int32())]
                columns += [pa.array(rows[name], pa.int64()) for name in ("start", "length", "ids_crc32")]
                columns += [pa.array(rows["ids"], pa.list_(pa.int32()))] * keep_ids
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32",
                                                           *["ids"] * keep_ids])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill bins with ``counts[length]`` pieces of each length: (number of bins, [(length, copies), ...]).

    Works on groups of equal bins, so its size depends on the number of
    different lengths, not of pieces.
    """
    left = dict(counts)
    gaps: dict[int, list] = defaultdict(list)
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for partner in (n for n in large if n <= min(length, capacity - length)):
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs:
                left[length] -= pairs
                left[partner] -= pairs
                gaps[capacity - length - partner].append((pairs, [(length, 1), (partner, 1)]))
        if left[length]:
            gaps[capacity - length].append((left[length], [(length, 1)]))
            left[length] = 0
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[length]
        while todo:
            gap = next((g for g in range(length, capacity + 1) if gaps.get(g)), None)
            bins, held = gaps[gap].pop() if gap is not None else (todo, [])
            gap = capacity if gap is None else gap
            each = min(gap // length, todo)
            full = min(bins, todo // each)
            gaps[gap - each * length].append((full, [*held, (length, each)]))
            todo -= full * each
            if bins > full and held:
                gaps[gap].append((bins - full, held))
    return [group for groups in gaps.values() for group in groups]


class Places:
    """Where the plan puts the n-th piece of each length."""

    def __init__(self, bins: list[tuple[int, list[tuple[int, int]]]]):
        slots, used, first = defaultdict(list), defaultdict(int), 0
        for number, held in bins:
            offset = 0
            for length, copies in held:
                slots[length].append((used[length], first, copies, offset))
                used[length] += number * copies
                offset += length * copies
            first += number
        self.slots = {length: np.array(rows, np.int64) for length, rows in slots.items()}

    def find(self, length: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = self.slots[length]
        start, first, copies, offset = rows[np.searchsorted(rows[:, 0], numbers, "right") - 1].T
        bin_of, turn = np.divmod(numbers - start, copies)
        return first + bin_of, offset + turn * length


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``, from 0 within each length, without gaps.

    The pieces of a length are numbered in groups side by side, shifted by the
    sizes of the groups before, so that a frequent length is not one task's work.
    """
    groups = NUMBERING_GROUPS + pieces.count() // 50_000_000
    piece = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (piece.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (piece.withColumn("inside", F.row_number().over(inside) - 1).join(shift, ["length", "part"])
            .withColumn("number", F.col("inside") + F.col("shift")).drop("part", "inside", "shift"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each.

    ``pieces`` should be a stored table, as it is read three times. The driver
    gets one count per length, at most ``capacity`` rows.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = Places(plan_bins(counts, capacity))

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, numbers = length.to_numpy(), number.to_numpy()
        sequence, offset = np.empty_like(numbers), np.empty_like(numbers)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(rows):
                sequence[rows], offset[rows] = places.find(int(lengths[rows[0]]), numbers[rows])
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # Only two numbers a piece are needed, so its ids are not sent along.
    find = F.pandas_udf(place, "sequence_id long, offset long")
    return (numbered_by_length(pieces).withColumn("place", find("length", F.col("number").cast("long")))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of at most ``capacity`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset, and the ids on request. Repeated and NULL doc_id values are packed
    like any other. ``tokenizer_dir`` defaults to the TOKENIZER_DIR variable and
    must exist on every executor.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_pieces(stored(token_pieces(docs, folder, capacity, keep_ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
