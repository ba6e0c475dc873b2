"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A text is
compared by the out-of-place distance: for each of its own most frequent
n-grams, how far its rank is from the rank in the profile, with the profile's
size as the penalty for a missing one. The nearest profile wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.llm.tables import in_parts, read_table

PROFILE_SIZE = 400
#: Profiles are fitted on about so many labelled documents of each language.
DOCUMENTS_PER_LANGUAGE = 5000
UNDETERMINED = "und"


@functools.cache
def letter_table() -> np.ndarray:
    """For each code point: its lower-case letter, or 0 if it is no letter."""
    return np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)), np.int64, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three letters of a whole text, as integers in ascending order, and their counts.

    Everything between two words counts as one blank; n-grams of blanks alone
    are left out. A text without a letter has none.
    """
    points = letter_table()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    letter = points > 0
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.concatenate([[0], points[letter | np.concatenate([[False], letter[:-1]])], [0]])
    points = points[np.concatenate([[True], (points[1:] > 0) | (points[:-1] > 0)])]
    pairs = (points[:-1] << 21) | points[1:]
    triples = (pairs[:-1] << 21) | points[2:]
    return np.unique(np.concatenate([points[points > 0], pairs, triples]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties go to the smaller n-gram."""
    if len(grams) > size:
        least = np.partition(counts, -size)[-size]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.argsort(-counts, kind="stable")[:size]]


def fit_profiles(labelled: DataFrame, size: int = PROFILE_SIZE,
                 documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Profiles from the texts and languages of ``labelled`` (doc_id, text, lang).

    Rows without text or language are ignored. Languages with more than
    ``documents_per_language`` documents are fitted on a sample of about that
    many, drawn by a hash of doc_id. The driver gets ``size`` n-grams a language.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    share = F.lit(0.0)
    for lang, n in known.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, min(1.0, documents_per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("profile"), "doc_id"), F.lit(1_000_000)) / 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                found = [ngram_counts(batch.column("text")[int(i)].as_py()) for i in np.flatnonzero(langs == lang)]
                grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(counts)], ["lang", "gram", "n"])

    ranks = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (known.where(draw < share).select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= size).orderBy("lang", "rank"))
    profiles: dict[str, list[int]] = {}
    for row in top.collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


class Nearest:
    """Out-of-place distances of texts to a set of profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.size, self.langs = size, sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.array([-1])]))
        self.ranks = np.full((len(self.grams), len(profiles)), -1, np.int64)
        for i, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def of(self, text: str | None) -> tuple[str, float]:
        """(language, score); the score is 1 for a text ranked just like the profile, 0 if nothing is shared."""
        top = most_frequent(*ngram_counts(text or ""), self.size)
        if not len(top) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], -1)
        apart = np.where(ranks >= 0, np.abs(ranks - np.arange(len(top))[:, None]), self.size).sum(0)
        best = int(apart.argmin())
        return self.langs[best], float(1 - apart[best] / (self.size * len(top)))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of each whole text.

    A NULL text or one without a letter is ``und`` with score 0. Only the text
    is looked at. Equal distances go to the first language in order of names.
    """
    nearest = Nearest(profiles, size)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [nearest.of(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its doc_id as text leaves ``part`` modulo ``parts``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    profiles = fit_profiles(docs.where(~held_out(3, 1)))
    return (identify_language(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score"))
