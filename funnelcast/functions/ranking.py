"""Ranking and top-k building blocks that stay distributed.

``dense_rank_desc`` ranks without a single-partition window: an unpartitioned
``dense_rank().over(Window.orderBy(...))`` moves every row into one task,
which does not hold once the ranked table grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.plans.storage import ensure_checkpoint_dir

RANGES_PER_DOUBLING = 8
"""Ranges into which the values between a number and its double are split; each range is ranked in its own task."""


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def value_range(value: Column) -> Column:
    """A number that never falls as ``value`` grows, equal for values of similar size; NULL is lowest, NaN highest."""
    x = value.cast("double")
    size = F.floor(F.log2(F.abs(x) + 1) * RANGES_PER_DOUBLING)
    return (F.when(x.isNull(), F.lit(-(1 << 20))).when(F.isnan(x), F.lit(1 << 20))
            .otherwise(F.signum(x).cast("int") * F.least(size, F.lit(1 << 19)).cast("int")))


def dense_rank_desc(df: DataFrame, order: Sequence[str], partition: Sequence[str] = (), rank_col: str = "rank",
                    then: Sequence[str] = (), held: bool = False) -> DataFrame:
    """Add the dense rank of ``order`` (descending, then ``then`` ascending, NULLs last) within ``partition``.

    Equal values share a rank and ranks have no gaps. The input is checkpointed
    once, so that it is not computed for the scores and again for the rows, unless
    the caller already has it ``held``. The distinct scores are split into ranges of the first order column, which must be a number, ranked
    range by range in parallel, and offset by the number of scores in the higher
    ranges. Only the sizes of the ranges, a few hundred per group, are ever
    combined in one place. The join back onto the rows is an equi-join that
    adaptive execution can split when many rows share one score.
    """
    part, keys = list(partition), [*partition, *order, *then]
    if not held:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    scores = df.select(*keys).distinct().withColumn("_range", value_range(F.col(order[0])))
    in_order = [*map(_desc, order), *(F.col(c).asc_nulls_last() for c in then)]
    local = scores.withColumn("_local_rank", F.dense_rank().over(Window.partitionBy(*part, "_range").orderBy(*in_order)))
    sizes = scores.groupBy(*part, "_range").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(*part).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*(F.col(c).alias(f"_o_{c}") for c in part), F.col("_range").alias("_o_range"),
                           F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_offset"))
    same_range = [F.col("_range") == F.col("_o_range"), *(F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in part)]
    ranks = local.join(offsets, same_range).select(
        *(F.col(c).alias(f"_r_{c}") for c in keys), (F.col("_offset") + F.col("_local_rank")).cast("int").alias(rank_col))
    return (df.join(ranks, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys])
            .drop(*(f"_r_{c}" for c in keys)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order; planned as a per-partition top-k and a merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in a total order, numbered from 1.

    ``row_number() <= k`` lets Spark keep only k rows per group in each map
    partition before the shuffle, so a hot group costs k rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)
