"""Mixing document sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, at most
``max_repeats`` times what it holds. A source's documents are then taken a
whole number of times each, and the rest of its target is filled by a sample
without replacement: every document draws a uniform number u and is ranked
by its random odds u / (1 - u) over the odds of its inclusion; the lowest
ranks are taken until the words suffice. A document that no longer fits is
passed over for later ones that do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelcast.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
RANK_BUCKETS = 4096
#: A sample is filled up until its words miss the target by at most this share.
CLOSE_ENOUGH = 0.001


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3),
                   max_repeats: float = 3.0) -> dict[str | None, float]:
    """Target words per source: all words shared by weight, no source above ``max_repeats`` times its size.

    Weights repeat over the sources in code-point order, NULL last. What a
    full source cannot take is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    targets, open_sources, left = {}, list(order), float(sum(sizes.values()))
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > max_repeats * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_sources}
        for s in full:
            targets[s] = max_repeats * sizes[s]
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def last_fitting(open_docs: DataFrame, gaps: dict[str | None, float]) -> DataFrame:
    """How far each source's documents fill its gap when taken by rank: (at, gap, bucket, words_before, cut, single).

    Only documents that fit the gap on their own count. Those of earlier buckets
    are taken, and those of ``bucket`` up to ``cut``, which is NULL if none of them is.
    """
    room = open_docs.sparkSession.createDataFrame(list(gaps.items()), "at string, gap double")
    fitting = open_docs.join(room, F.col("source").eqNullSafe(F.col("at"))).where("size <= gap")
    before = Window.partitionBy("at").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = (fitting.groupBy("at", "gap", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("words_before", F.coalesce(F.sum("words").over(before), F.lit(0))).where("words_before <= gap")
            .groupBy(F.col("at").alias("of")).agg(F.max(F.struct("bucket", "words_before")).alias("last")))
    # Equal rows are taken together, so that a rank tells what is taken.
    inside = (Window.partitionBy("at").orderBy("rank", "doc_id", "size")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.col("last.words_before") + F.sum("size").over(inside)
    # One row per source, as many as the driver holds already.
    return (fitting.join(F.broadcast(last), F.col("at").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("last.bucket")))
            .withColumn("total", total).groupBy("at", "gap", "last")
            .agg(F.max(F.when(F.col("total") <= F.col("gap"), F.struct("rank", "doc_id", "size", "total"))).alias("cut"))
            .select("at", "gap", "last.bucket", "last.words_before", "cut", F.lit(False).alias("single")))


def first_that_fits(open_docs: DataFrame, gaps: dict[str | None, float]) -> DataFrame:
    """The document of lowest rank that fits each source's gap, as a fill that takes it alone."""
    room = open_docs.sparkSession.createDataFrame(list(gaps.items()), "at string, gap double")
    place = F.struct("rank", "doc_id", "size", F.col("size").alias("total"))
    return (open_docs.join(room, F.col("source").eqNullSafe(F.col("at"))).where("size between 1 and gap")
            .groupBy("at", "gap").agg(F.min("bucket").alias("bucket"), F.min(place).alias("cut"))
            .select("at", "gap", "bucket", F.lit(0).cast("long").alias("words_before"), "cut", F.lit(True).alias("single")))


def with_sample(ranked: DataFrame, fills: DataFrame) -> DataFrame:
    """``ranked`` with ``sampled``: whether one of the ``fills`` of its source takes the document."""
    rules = fills.groupBy("at").agg(F.collect_list(F.struct("gap", "bucket", "cut", "single")).alias("rules"))
    place = F.struct("rank", "doc_id", "size")

    def takes(rule: Column) -> Column:
        cut = F.struct(rule["cut"]["rank"].alias("rank"), rule["cut"]["doc_id"].alias("doc_id"),
                       rule["cut"]["size"].alias("size"))
        upto = (F.col("bucket") < rule["bucket"]) | (
            (F.col("bucket") == rule["bucket"]) & rule["cut"].isNotNull() & (place <= cut))
        return F.when(rule["single"], place == cut).otherwise((F.col("size") <= rule["gap"]) & upto)

    return (ranked.join(F.broadcast(rules), F.col("source").eqNullSafe(F.col("at")), "left")
            .withColumn("sampled", (F.col("chance") > 0) & F.coalesce(F.exists("rules", takes), F.lit(False)))
            .drop("at", "rules"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3.0,
                seed: int = 17, draw_by: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies, taken).

    ``docs`` needs doc_id, text and source. A document without words counts no
    words and gets as many whole copies as its source's documents do, or one more. The same input and seed give
    the same mix. Rows draw their numbers by ``draw_by``. The driver holds a few numbers per source, not per document.

    Documents are taken by rank while they fit; those that do not are passed
    over. If the others cannot fill the gap, the first one passed over is taken
    and the rest of the gap filled anew. Of the documents not taken, one more joins if its size brings the
    total nearer to the target.
    """
    spark = docs.sparkSession
    doc = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             F.xxhash64(F.lit(seed), draw_by).alias("draw")), "sizes")
    sizes = {r[0]: r[1] for r in doc.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(sizes, weights, max_repeats)
    plan, gaps = [], {}
    for source, target in targets.items():
        ratio = target / sizes[source] if sizes[source] else 0.0
        whole = int(ratio + 1e-12)
        plan.append((source, sizes[source], target, whole, max(0.0, ratio - whole)))
        if ratio > whole:
            gaps[source] = target - whole * sizes[source]
    plan = spark.createDataFrame(plan, "of string, source_size long, target double, whole int, chance double")

    u = (F.pmod("draw", F.lit(1 << 40)) + F.lit(0.5)) / F.lit(float(1 << 40))
    # Within a source ranks grow with u, so buckets of u are ranges of ranks.
    ranked = (doc.join(plan, doc.source.eqNullSafe(plan["of"])).withColumn("u", u)
              .withColumn("rank", F.when(F.col("chance") > 0, (F.col("u") / (1 - F.col("u")))
                                         / (F.col("chance") / (1 - F.col("chance")))))
              .withColumn("bucket", F.floor(F.col("u") * RANK_BUCKETS)).drop("of", "u", "draw"))
    fills, schema = [], last_fitting(ranked, {}).schema
    left, open_gaps, short = dict(gaps), dict(gaps), dict(gaps)

    def not_taken() -> DataFrame:
        return with_sample(ranked, spark.createDataFrame(fills, schema)).where("not sampled") if fills else ranked

    while open_gaps:
        found = last_fitting(not_taken(), open_gaps).collect()
        fills += found
        open_gaps = {}
        for row in found:
            words = row.cut.total if row.cut else row.words_before
            left[row["at"]] = row.gap - words
            if words and left[row["at"]] > CLOSE_ENOUGH * targets[row["at"]]:
                open_gaps[row["at"]] = left[row["at"]]
        short = {s: gap for s, gap in short.items() if left[s] > CLOSE_ENOUGH * targets[s]}
        if short and not open_gaps:
            for row in first_that_fits(not_taken(), short).collect():
                fills = [f for f in fills if f["at"] != row["at"]] + [row]
                left[row["at"]] = open_gaps[row["at"]] = row.gap - row.cut.size
            short = {}

    sampled = with_sample(ranked, spark.createDataFrame(fills, schema))
    room = spark.createDataFrame(list(left.items()), "at string, room double")
    miss = F.abs(F.col("room") - F.col("size"))
    last = (sampled.where("chance > 0 and not sampled and size > 0")
            .join(room, F.col("source").eqNullSafe(F.col("at"))).where(miss < F.col("room"))
            .groupBy("at").agg(F.min(F.struct(miss.alias("miss"), "rank", "doc_id")).alias("last")))
    joins = F.col("last").isNotNull() & F.col("last.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("last.rank") == F.col("rank"))
    return (sampled.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("at")), "left")
            .withColumn("copies", F.col("whole") + (F.col("sampled") | F.coalesce(joins, F.lit(False))).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it. Expects unique doc_id values."""
    copies = mix.select(F.col("doc_id").alias("mixed_id"), "copies").where("copies > 0")
    return (docs.select(F.struct(*docs.columns).alias("doc")).join(copies, F.col("doc.doc_id") == F.col("mixed_id"))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source, three weights in turn."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
