"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and returns a table with the columns
of ``documents``; the last returns the packed pieces. ``run`` writes every
stage's table as Parquet in the session's shared folder and reads it back, so
a lost executor costs at most the stage in progress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.language import UNDETERMINED, fit_profiles, identify_language
from funnelcast.llm.mixing import mix_sources, repeat_documents
from funnelcast.llm.near_duplicates import link_documents
from funnelcast.llm.packing import pack_documents
from funnelcast.llm.repeated_passages import remove_repeated_passages
from funnelcast.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that share no n-gram with any known language."""
    found = identify_language(docs, fit_profiles(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0)).select(docs.columns)


def row_key(docs: DataFrame) -> Column:
    """A number for each row that does not depend on its doc_id alone; only rows equal in all columns share it."""
    # Hashing skips NULLs, so their places are hashed too.
    return F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates: the one with the smallest doc_id, NULL last."""
    keyed = docs.withColumn("row_key", row_key(docs))
    classes = (link_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"))
               .select(F.col("doc_id").alias("linked_key"), "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = (keyed.select("row_key", "doc_id").distinct().join(classes, F.col("row_key") == F.col("linked_key"))
            .groupBy("component_id").agg(first).select(F.col("first.row_key").alias("kept_key")))
    return (keyed.dropDuplicates(["row_key"]).join(kept, F.col("row_key") == F.col("kept_key"), "left_semi")
            .select(docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that occur more than once out of the texts; documents of which nothing is left go."""
    # The other columns travel in place of the id, so no row has to be found again by its doc_id.
    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars")))
    left = remove_repeated_passages(docs.select(others.alias("doc_id"), "text"), keep_text=True).where("text != ''")
    kinds = dict(docs.dtypes)
    texts = {"text": F.col("text"), "n_chars": F.length("text").cast(kinds.get("n_chars", "long"))}
    return left.select(*(texts.get(c, F.col("doc_id").getField(c)).alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target share of words."""
    # Rows are numbered in a stored copy, as equal rows must be told apart too. What they hold decides the sample.
    rows = stored(docs.withColumn("row_key", row_key(docs)).withColumn("given_id", F.col("doc_id"))
                  .withColumn("doc_id", F.monotonically_increasing_id()), "numbered")
    mixed = repeat_documents(rows, mix_sources(rows, draw_by="row_key"))
    return mixed.withColumn("doc_id", F.col("given_id")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place their token ids in sequences of 2048 tokens."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
