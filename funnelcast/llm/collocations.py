"""Mining phrases whose words stand together more often than chance.

A phrase of n + 1 words is a pair of overlapping phrases of n words, and it
cannot be frequent unless both are. So phrases grow by one word a level: the
frequent ones of a level are numbered, the more frequent the lower, texts become
sequences of these numbers, and neighbouring numbers are counted as pairs.

Texts are turned into chunks of number sequences once. Each chunk has its own
small numbering of what it holds, and deals its counts to buckets by a hash of the
phrase. A bucket adds up the chunks' counts and sends back the numbers of those
phrases that are frequent in all chunks together, so no task needs the whole
vocabulary. Between chunks and buckets, counts travel as packed numbers, one row per
chunk and bucket. Inside a chunk, the grid of number pairs is split into tiles. The
frequent numbers are low, so most pairs fall into a few tiles, which are counted by
direct addressing; all sparse tiles are counted by sorting their coordinates.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.llm.fingerprints import mixed
from funnelcast.llm.links import by_tile
from funnelcast.llm.tables import read_table, stored

#: Characters of text in a chunk; a longer document is a chunk of its own.
CHUNK_CHARS = 16_000_000
#: Buckets that add up counts: at least so many, and one for so many characters of text.
LEAST_BUCKETS, BUCKET_CHARS = 64, 16_000_000
DEALT = "dealt array<struct<bucket:long,places:binary,counts:binary,keys:binary>>"
DEALT_TYPE = pa.list_(pa.struct({"bucket": pa.int64(), "places": pa.binary(), "counts": pa.binary(), "keys": pa.binary()}))
#: Numbers along the side of a tile, tiles along the side of the grid that may be dense, and pairs that make one dense.
TILE, GRID, DENSE = 1024, 64, 1 << 17
#: A word never holds a mark that ends a piece, so a full stop can stand for the gap between pieces.
GAP = b"."
LETTERS = bytes(range(256)).translate(bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + GAP * 9))


class Numbers(dict):
    """Numbers words in the order in which they come; the gap is 0."""

    def __init__(self) -> None:
        super().__init__({GAP: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers as bytes, the lowest byte of all first and the highest last, which compresses well."""
    return np.ascontiguousarray(numbers, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def deal(bucket: np.ndarray, counts: np.ndarray, keys: Callable[[np.ndarray], bytes]) -> list[dict]:
    """What a chunk sends to each bucket; entry i has the number i + 1 in the chunk, and ``keys`` packs those of some entries."""
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    return [{"bucket": int(bucket[rows[0]]), "places": packed(np.diff(rows, prepend=-1)), "counts": packed(counts[rows]),
             "keys": keys(rows)} for rows in np.split(order, starts[1:])]


def word_chunks(docs: DataFrame, buckets: int) -> DataFrame:
    """(chunk, lang, sequence, n, dealt): texts as packed numbers, 0 for a gap, their words, and the counts of different ones."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
        size = 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, (numbers, parts) in held.items():
                if len(numbers) == 1:
                    continue
                sequence = np.concatenate(parts)
                words = np.array([word.decode("utf-8", "replace").encode() for word in numbers][1:], object)
                counts = np.bincount(sequence, minlength=len(numbers))[1:]
                bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
                # No word holds a line break.
                sent = deal(bucket, counts, lambda rows, words=words: b"\n".join(words[rows]))
                yield pa.RecordBatch.from_pydict({"lang": [lang], "sequence": [packed(sequence)], "n": [int(counts.sum())],
                                                  "dealt": pa.array([sent], DEALT_TYPE)})

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                data = text.as_buffer().to_pybytes()
                numbers, parts = held.setdefault(lang, (Numbers(), []))
                words = data.translate(LETTERS).replace(GAP, b" . ").split()
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                parts.append(np.zeros(1, np.int32))
                size += len(data)
                if size >= CHUNK_CHARS:
                    yield from flushed()
                    held, size = {}, 0
        yield from flushed()

    given = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"),
                                                  F.col("text").cast("binary").alias("text"))
    return (given.mapInArrow(chunks, f"lang string, sequence binary, n long, {DEALT}")
            .withColumn("chunk", F.monotonically_increasing_id()))


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs as left << 32 | right, how often each occurs, and which of them stands at each place."""
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    which, known = np.empty(len(left), np.int64), 0
    tile = (left // TILE) * GRID + right // TILE
    tile[(left >= TILE * GRID) | (right >= TILE * GRID)] = GRID * GRID
    dense = np.flatnonzero(np.bincount(tile, minlength=GRID * GRID + 1)[:-1] >= DENSE)
    for t in dense:
        at = np.flatnonzero(tile == t)
        cells = left[at] % TILE * TILE + right[at] % TILE
        count = np.bincount(cells, minlength=TILE * TILE)
        found = np.flatnonzero(count)
        place = np.zeros(TILE * TILE, np.int64)
        place[found] = np.arange(known, known + len(found))
        which[at] = place[cells]
        keys.append((t // GRID * TILE + found // TILE) << 32 | (t % GRID * TILE + found % TILE))
        counts.append(count[found])
        known += len(found)
    at = np.flatnonzero(~np.isin(tile, dense))
    found, place, count = np.unique(left[at] << 32 | right[at], return_inverse=True, return_counts=True)
    which[at] = place + known
    return np.concatenate([*keys, found]), np.concatenate([*counts, count]), which


def pair_chunks(chunks: DataFrame, buckets: int) -> DataFrame:
    """(chunk, sequence, dealt) of the pairs of neighbours in ``chunks`` (chunk, sequence, ids).

    ``ids`` holds the numbers in the chunk and in all chunks of what is frequent;
    anything else parts its neighbours.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sequence = unpacked(batch.column("sequence")[i])
                rank = np.full(sequence.max(initial=0) + 1, -1, np.int64)
                for ids in batch.column("ids")[i].values:
                    place, number = unpacked(ids).reshape(2, -1)
                    rank[place] = number
                ranks = rank[sequence]
                at = np.flatnonzero((ranks[:-1] >= 0) & (ranks[1:] >= 0))
                keys, counts, which = count_pairs(ranks[at], ranks[at + 1])
                paired = np.zeros(len(ranks), np.int32)
                paired[at] = which + 1
                # One gap parts its neighbours as well as many.
                paired = paired[(paired != 0) | (np.append(1, paired[:-1]) != 0)]
                if len(keys):
                    left, right = keys >> 32, keys & 0xFFFFFFFF
                    bucket = ((mixed(keys.astype(np.uint64)) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                    sent = deal(bucket, counts, lambda rows, left=left, right=right: packed(
                        np.concatenate([np.diff(left[rows], prepend=0), right[rows]])))
                    yield pa.RecordBatch.from_pydict({"chunk": [batch.column("chunk")[i].as_py()],
                                                      "sequence": [packed(paired)], "dealt": pa.array([sent], DEALT_TYPE)})

    return chunks.select("chunk", "sequence", "ids").mapInArrow(pairs, f"chunk long, sequence binary, {DEALT}")


def frequent_entries(dealt: DataFrame, buckets: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """What occurs ``min_count`` times in all chunks together, from the counts that they have ``dealt``.

    Returns (chunk, ids) with the numbers in the chunk and in all chunks, and one
    row (a, id, key) per frequent key with its occurrences and number. Numbers
    fall in each bucket as frequency rises and are dealt to the buckets in turn. A key is
    (lang, phrase) if ``dealt`` has a lang, otherwise a pair (left, right).
    """
    words = "lang" in dealt.columns
    names = ["lang", "phrase"] if words else ["left", "right"]

    def add_up(bucket: pa.Table) -> pa.RecordBatch | None:
        places = [np.cumsum(unpacked(x)) for x in bucket.column("places")]
        counts = np.concatenate([unpacked(x) for x in bucket.column("counts")])
        if words:
            of_chunk = bucket.column("lang").combine_chunks().dictionary_encode()
            word = pa.array(b"\n".join(bucket.column("keys").to_pylist()).split(b"\n")).dictionary_encode()
            first, second = np.repeat(of_chunk.indices.to_numpy(), [len(p) for p in places]), word.indices.to_numpy()
        else:
            pairs = [unpacked(x).reshape(2, -1) for x in bucket.column("keys")]
            first, second = np.concatenate([np.cumsum(p[0]) for p in pairs]), np.concatenate([p[1] for p in pairs])
        keys, which = np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)
        total = np.bincount(which, counts).astype(np.int64)
        frequent = np.argsort(-total, kind="stable")[:np.count_nonzero(total >= min_count)]
        if not len(frequent):
            return None
        numbers = np.full(len(keys), -1, np.int64)
        numbers[frequent] = np.arange(len(frequent)) * buckets + bucket.column("bucket")[0].as_py()
        chunks, ids = [], []
        edges = np.cumsum([len(p) for p in places])[:-1]
        for chunk, place, number in zip(bucket.column("chunk").to_pylist(), places, np.split(numbers[which], edges), strict=True):
            kept = number >= 0
            if kept.any():
                chunks.append(chunk)
                ids.append(packed(np.concatenate([place[kept], number[kept]])))
        first, second = pa.array(keys[frequent] >> 32), pa.array(keys[frequent] & 0xFFFFFFFF)
        if words:
            first, second = of_chunk.dictionary.take(first), word.dictionary.take(second).cast(pa.string())
        found = pa.table([pa.array(total[frequent]), pa.array(numbers[frequent]), first, second], ["a", "id", *names])
        back = pa.table([pa.array(chunks, pa.int64()), pa.array(ids, pa.binary())], ["chunk", "ids"])
        return pa.concat_tables([back, found], promote_options="default").combine_chunks().to_batches()[0]

    kind = "string" if words else "long"
    added = stored(by_tile(dealt, ["bucket"], add_up, "chunk long, ids binary, a long, id long, "
                           + ", ".join(f"{name} {kind}" for name in names)), "frequent")
    return added.where("chunk is not null").select("chunk", "ids"), added.where("chunk is null").drop("chunk", "ids")


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``max_words`` words that occur ``min_count`` times, and the number of words per language.

    Phrases are (lang, phrase, n_words, a, id, left, right): ids count per number
    of words, and ``left`` and ``right`` are those of the phrase without its last
    and without its first word.
    """
    def dealt(chunks: DataFrame, *by: str) -> DataFrame:
        return chunks.select("chunk", *by, F.explode("dealt").alias("part")).select("chunk", *by, "part.*")

    size, buckets = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0, LEAST_BUCKETS
    while buckets * BUCKET_CHARS < size:
        buckets *= 2
    chunks = stored(word_chunks(docs, buckets), "words")
    totals = chunks.groupBy("lang").agg(F.sum("n").alias("n"))
    found, keys = frequent_entries(dealt(chunks, "lang"), buckets, min_count)
    phrases = keys.select("lang", "phrase", F.lit(1).alias("n_words"), "a", "id",
                          F.lit(None).cast("long").alias("left"), F.lit(None).cast("long").alias("right"))
    levels = [phrases]
    for n_words in range(2, max_words + 1):
        ids = found.groupBy("chunk").agg(F.collect_list("ids").alias("ids"))
        chunks = stored(pair_chunks(chunks.select("chunk", "sequence").join(ids, "chunk"), buckets), "pairs")
        found, keys = frequent_entries(dealt(chunks), buckets, min_count)
        first = phrases.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("begin"))
        last = phrases.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("end"))
        phrases = stored(keys.join(first, "left").join(last, "right")
                         .select("lang", F.concat_ws(" ", "begin", "end").alias("phrase"), F.lit(n_words).alias("n_words"),
                                 "a", "id", "left", "right"), "phrases")
        levels.append(phrases)
    whole = levels[0]
    for phrases in levels[1:]:
        whole = whole.union(phrases)
    return whole, totals


def mine_collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """Each language's phrases with the strongest ties: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` needs text and lang. A to Z are read as a to z; the marks ``.,;:!?``
    and line breaks end a piece, and phrases lie within pieces. A phrase of 2 to
    ``max_words`` words that occurs ``a >= min_count`` times is cut in two where
    its parts, with ``l`` and ``r`` occurrences, tie it together the least: its
    score is floor(1000 * a * n / (l * r)), with ``n`` words in the language. Ties
    go to the shorter first part. A phrase that always occurs inside one longer
    phrase is left out.

    ``top`` phrases are returned per language, by score, then ``a``, then phrase.
    A NULL text has no words, a NULL lang is ``und``; repeated rows count
    repeatedly. Up to 2^31 frequent phrases of one length are supported.
    """
    phrases, totals = frequent_phrases(docs, max_words, min_count)
    candidates = phrases.where("n_words > 1")
    # Whatever holds a phrase, however long, is no more frequent than a phrase of one word more that holds it.
    longer = (candidates.select(F.explode(F.array("left", "right")).alias("id"), (F.col("n_words") - 1).alias("n_words"), "a")
              .distinct())
    cut = (candidates.join(longer, ["id", "n_words", "a"], "left_anti")
           .select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
           .withColumn("begin", F.expr("substring_index(phrase, ' ', k)"))
           .withColumn("end", F.expr("substring(phrase, length(begin) + 2)")))
    count = phrases.select("lang", "phrase", "a")
    exact = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr(f"(1000 * ({exact['a']} * {exact['n']})) div ({exact['l']} * {exact['r']})")
    scored = (cut.join(count.toDF("lang", "begin", "l"), ["lang", "begin"]).join(count.toDF("lang", "end", "r"), ["lang", "end"])
              .join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of all documents."""
    return mine_collocations(read_table(spark, folder, "documents"))
