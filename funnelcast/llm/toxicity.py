"""Toxicity scores for texts that may hide their words.

Writers disguise words with look-alike characters (``1d10t``), separators
(``i.d.i.o.t``, ``i d i o t``) and repetition (``idiooot``). Such a word is read
as a noisy channel's output: a lattice holds what each character may stand
for, and Viterbi decoding finds the reading that a character language model
and the channel find most likely. The restored words are then scored by how
often words with the same beginning occur in toxic and in other documents.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.language import held_out
from funnelcast.llm.tables import read_table, stored

#: What a character may stand for besides itself.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i"}
#: Costs in nats: reading a look-alike, dropping a separator, a repeated character, and one that may be a letter.
LOOK_COST, DROP_COST, REPEAT_COST, LOST_COST = 1.0, 1.5, 1.0, 8.0
#: The rules are fitted on about so many labelled documents at most.
SAMPLE_DOCUMENTS = 25_000
#: Word beginnings of these lengths are features, besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: A rule explains at least so many toxic documents that no other explains; a clean one counts for so many.
LEAST_GAIN, CLEAN_COST = 2, 3
#: A rule's share of toxic documents is taken as if it also occurred in so many clean ones.
DOUBT = 1.0
THRESHOLD = 0.3

WORD = re.compile(r"\S+")
PLAIN = re.compile(r"[^\W\d_]+")
TRIPLE = re.compile(r"([^\W\d_])\1\1")
#: Single characters in a row, each but the first after one white-space character: a spaced-out word.
SPACED = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")
EDGE = re.compile(r"^[^\w@$!|+(€£¡]+|[^\w@$!|+€£¡]+$|([^\w\s])\1{2,}$")


class CharacterModel:
    """Bigram probabilities of letters in words, with the word's ends as ``^`` and ``$``."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        total: dict[str, int] = {}
        for (first, _), n in counts.items():
            total[first] = total.get(first, 0) + n
        self.cost = {pair: -float(np.log((n + 0.1) / (total[pair[0]] + 10))) for pair, n in counts.items()}
        self.unseen = {first: -float(np.log(0.1 / (n + 10))) for first, n in total.items()}

    def __call__(self, first: str, second: str) -> float:
        known = self.cost.get((first, second))
        return self.unseen.get(first, 5.0) if known is None else known


def restore(word: str, model: CharacterModel) -> str:
    """The likeliest reading of a lower-case word; a word of plain letters without triples is its own.

    Viterbi over the lattice: a state is the last letter read and whether the
    character before was that letter itself. Digits and symbols without a
    reading are dropped as separators.
    """
    best: dict[str, tuple[float, str]] = {"^": (0.0, "")}
    for at, char in enumerate(word):
        letters = char if char.isalpha() else LOOKS_LIKE.get(char, "")
        price = 0.0 if char.isalpha() else LOOK_COST
        then: dict[str, tuple[float, str]] = {}
        for last, (cost, text) in best.items():
            for letter in letters:
                new = cost + price + model(last, letter)
                if letter not in then or new < then[letter][0]:
                    then[letter] = (new, text + letter)
            repeated = at > 0 and char == word[at - 1] and last != "^"
            if repeated or not char.isalpha():
                new = cost + (REPEAT_COST if repeated else LOST_COST if letters else DROP_COST)
                if last not in then or new < then[last][0]:
                    then[last] = (new, text)
        best = then
    return min((cost + model(last, "$"), text) for last, (cost, text) in best.items())[1]


def restored_words(text: str, read) -> set[str]:
    """The different words of a whole text after restoring; ``read`` decodes one noisy word."""
    text = text.lower()
    words = set(WORD.findall(text))
    words.update("".join(found.split()) for found in SPACED.findall(text))
    out = set()
    for word in words:
        if not PLAIN.fullmatch(word):
            word = EDGE.sub("", EDGE.sub("", word))
        if PLAIN.fullmatch(word) and not TRIPLE.search(word):
            out.add(word)
        elif word and any(c.isalpha() or c in LOOKS_LIKE for c in word):
            # Long tokens are mostly addresses and keys; they are read in parts between separators.
            parts = [word] if len(word) <= 24 else re.split(r"[^\w@$!]+", word)
            out.update(read(part) for part in parts if part)
    out.discard("")
    return out


def features(words: Iterable[str]) -> set[str]:
    """Whole words (ending in a blank) and word beginnings."""
    return {w + " " for w in words} | {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}


def reader(model: CharacterModel):
    return functools.lru_cache(200_000)(lambda word: restore(word, model))


def labelled_sample(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(text, toxic) of about ``documents`` labelled documents, equal texts once for each label."""
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, documents / max(1, labels.count()))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    # The sample holds two numbers a row and its size is bounded, so it can go to every executor.
    sample = F.broadcast(labels.where(draw < share))
    return (docs.where("text is not null").select("doc_id", "text").join(sample, "doc_id")
            .groupBy(F.xxhash64("text").alias("same"), "toxic").agg(F.first("text").alias("text"))
            .select("text", F.col("toxic").cast("int").alias("toxic")))


def fit_characters(docs: DataFrame) -> CharacterModel:
    """Letter pairs of the different plain words of every document.

    Each batch counts its words before their pairs, and Spark adds up the
    counts. The driver gets one row per pair, which the alphabets in use bound.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch.column("text"):
                words.update(set(PLAIN.findall((text.as_py() or "").lower())))
            pairs: dict[tuple[str, str], int] = {}
            for word, n in words.items():
                for pair in zip("^" + word, word + "$", strict=True):
                    pairs[pair] = pairs.get(pair, 0) + n
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in pairs], pa.string()),
                                              pa.array([b for _, b in pairs], pa.string()),
                                              pa.array(list(pairs.values()), pa.int64())], ["a", "b", "n"])

    pairs = (docs.select("text").mapInArrow(count, "a string, b string, n long")
             .groupBy("a", "b").agg(F.sum("n").alias("n")))
    return CharacterModel({(r["a"], r["b"]): r["n"] for r in pairs.collect()})


def with_words(sample: DataFrame, model: CharacterModel) -> DataFrame:
    """(words, toxic): the restored words of each document."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader(model)
        for batch in batches:
            found = [sorted(restored_words(text.as_py(), read)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column("toxic")],
                                             ["words", "toxic"])

    return sample.mapInArrow(words, "words array<string>, toxic int")


def feature_counts(words: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """In how many documents each feature occurs: (feature, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for row in batch.column("words").to_pylist():
                seen.update(features(row) if among is None else features(row) & among)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()),
                                              pa.array(list(seen.values()), pa.int64())], ["feature", "n"])

    return (words.select("words").mapInArrow(count, "feature string, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")))


def choose_rules(toxic: list[set[str]], clean: dict[str, int]) -> dict[str, float]:
    """Features that together explain the toxic documents, with the chance that a document with one is toxic.

    The feature that explains most documents not yet explained is taken
    first; a clean document with it counts against it. What merely stands
    beside a toxic word explains nothing new and is never taken.
    """
    where: dict[str, set[int]] = {}
    for i, names in enumerate(toxic):
        for name in names:
            where.setdefault(name, set()).add(i)
    rules, open_docs = {}, set(range(len(toxic)))
    heap = [(-len(found) + CLEAN_COST * clean.get(name, 0), len(name), name) for name, found in where.items()]
    heapq.heapify(heap)
    while heap:
        gain, size, name = heapq.heappop(heap)
        now = -len(where[name] & open_docs) + CLEAN_COST * clean.get(name, 0)
        if now > -LEAST_GAIN:
            continue
        if now > gain:
            heapq.heappush(heap, (now, size, name))
            continue
        rules[name] = len(where[name]) / (len(where[name]) + clean.get(name, 0) + DOUBT)
        open_docs -= where[name]
    return rules


def fit_rules(words: DataFrame) -> dict[str, float]:
    """Rules from the stored sample of restored words. The driver gets what the bounded sample's toxic rows hold."""
    toxic = words.where("toxic > 0")
    often = feature_counts(toxic).where(F.col("n") >= LEAST_GAIN)
    total = {r[0]: r[1] for r in often.collect()}
    clean = {r[0]: r[1] for r in feature_counts(words.where("toxic = 0"), frozenset(total)).collect()}
    telling = frozenset(name for name, n in total.items() if n > CLEAN_COST * clean.get(name, 0))
    return choose_rules([features(r[0]) & telling for r in toxic.select("words").toLocalIterator()], clean)


def score_words(words: set[str], rules: dict[str, float]) -> float:
    """The strongest rule that a word meets, else 0."""
    return max((rules[name] for name in features(words) if name in rules), default=0.0)


def score_toxicity(docs: DataFrame, model: CharacterModel, rules: dict[str, float],
                   threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) of every row's whole text; a NULL or empty text scores 0."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader(model)
        for batch in batches:
            scores = [score_words(restored_words(text.as_py() or "", read), rules) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return (docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(4, 2))
    sample = stored(labelled_sample(docs, labels), "labelled")
    model = fit_characters(docs)
    rules = fit_rules(stored(with_words(sample, model), "words"))
    return (score_toxicity(docs, model, rules)
            .select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted"))
