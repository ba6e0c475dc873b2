"""Learned scores and segments, trained and applied with Spark ML.

Both models train on the cluster (logistic regression by distributed
L-BFGS, k-means by distributed Lloyd iterations); only model coefficients
and k cluster centres ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.plans.storage import ensure_checkpoint_dir

HOLDOUT_MODULUS = 5
"""Journeys of customers whose id is divisible by this are held out from training."""

CLUSTERS = 4


def _category(c: str) -> F.Column:
    """A category label for one-hot encoding; missing and empty values share one label."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("(blank)")).otherwise(F.col(c))


def journey_features(journeys: DataFrame, contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Journey flags and dates with contact and campaign attributes; nothing from sales."""
    c = contacts.select("customer_id", "age", "segment", F.lit(1.0).alias("known_contact"))
    m = campaigns.select("campaign_id", "channel", "start_date", "end_date", F.lit(1.0).alias("clean_campaign"))
    j = journeys.join(c, "customer_id", "left").join(m, "campaign_id", "left")
    return j.select(
        "customer_id", "campaign_id",
        F.col("opened").cast("double").alias("opened"),
        F.col("clicked").cast("double").alias("clicked"),
        F.coalesce("known_contact", F.lit(0.0)).alias("known_contact"),
        F.coalesce("clean_campaign", F.lit(0.0)).alias("clean_campaign"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.col("first_interaction").isNull().cast("double").alias("undated"),
        F.coalesce(F.datediff("first_interaction", "start_date").cast("double"), F.lit(0.0)).alias("days_in"),
        F.coalesce(F.datediff("end_date", "first_interaction").cast("double"), F.lit(0.0)).alias("days_left"),
        _category("segment").alias("segment"),
        _category("channel").alias("channel"),
    )


def purchase_propensity(journeys: DataFrame, contacts: DataFrame, campaigns: DataFrame,
                        enriched: DataFrame) -> DataFrame:
    """Score held-out journeys by the learned probability that they end in a purchase.

    The label is whether an enriched sale exists for the journey's customer
    and campaign; the model sees only the other customers' journeys.
    """
    bought = enriched.select("customer_id", "campaign_id").distinct().withColumn("label", F.lit(1))
    # Fitting makes several passes (indexing, then L-BFGS iterations); the
    # labelled features are checkpointed once so no pass recomputes the joins.
    ensure_checkpoint_dir(journeys.sparkSession)
    data = (journey_features(journeys, contacts, campaigns)
            .join(bought, ["customer_id", "campaign_id"], "left")
            .withColumn("label", F.coalesce("label", F.lit(0)).cast("int"))
            .checkpoint(eager=True))
    held_out = F.col("customer_id") % HOLDOUT_MODULUS == 0
    numeric = ["opened", "clicked", "known_contact", "clean_campaign", "age", "age_missing", "undated",
               "days_in", "days_left"]
    stages = [
        StringIndexer(inputCols=["segment", "channel"], outputCols=["segment_ix", "channel_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["segment_ix", "channel_ix"], outputCols=["segment_vec", "channel_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["segment_vec", "channel_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    train = data.where(~held_out).withColumn("label", F.col("label").cast("double"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data.where(held_out))
    return scored.select("customer_id", "campaign_id", "label",
                         vector_to_array("probability")[1].alias("score"))


def rfm(enriched: DataFrame) -> DataFrame:
    """Recency (days before the latest sale overall), frequency and spend per buying customer."""
    per_customer = (enriched.groupBy("customer_id")
                    .agg(F.max("sale_date").alias("last_sale"), F.count(F.lit(1)).alias("frequency"),
                         F.sum("amount").cast("double").alias("monetary")))
    latest = enriched.agg(F.max("sale_date")).first()[0]  # one value
    return per_customer.select("customer_id",
                               F.datediff(F.lit(latest), "last_sale").cast("int").alias("recency_days"),
                               "frequency", "monetary")


def _standardised(points: DataFrame, cols: list[str]) -> DataFrame:
    stats = points.agg(*[F.avg(c).alias(f"{c}_mean") for c in cols],
                       *[F.stddev_pop(c).alias(f"{c}_sd") for c in cols]).first()
    out = points
    for c in cols:
        mean, sd = stats[f"{c}_mean"] or 0.0, stats[f"{c}_sd"] or 0.0
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        out = out.withColumn(f"z_{c}", z)
    return out


def _distances(centres: list[list[float]], zcols: list[str]) -> list[F.Column]:
    return [sum((F.col(z) - F.lit(float(c[i]))) ** 2 for i, z in enumerate(zcols)) for c in centres]


def _nearest(centres: list[list[float]], zcols: list[str]) -> F.Column:
    dists = _distances(centres, zcols)
    best = F.lit(0)
    best_d = dists[0]
    for k in range(1, len(dists)):
        best = F.when(dists[k] < best_d, F.lit(k)).otherwise(best)
        best_d = F.least(best_d, dists[k])
    return best


def customer_value_clusters(enriched: DataFrame, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Four value clusters of buying customers by standardised recency, frequency and spend.

    Spark ML's k-means proposes the partition; Lloyd steps on the cluster
    then run until every customer's nearest cluster mean is its own, so the
    partition returned is a fixed point of the k-means rule. While a cluster is
    empty, its centre goes to the customer farthest from any, so there are ``k``
    clusters if there are as many different customers. Each step lowers
    the distances to the means, so it ends; should rounding ever lead back to
    means seen before, an error is raised rather than an unstable partition
    returned.
    """
    cols = ["recency_days", "frequency", "monetary"]
    zcols = [f"z_{c}" for c in cols]
    points = _standardised(rfm(enriched), cols).persist()
    try:
        assembled = VectorAssembler(inputCols=zcols, outputCol="features").transform(points)
        model = KMeans(k=k, seed=seed, tol=0.0, maxIter=100, featuresCol="features").fit(assembled)
        centres = [list(c) for c in model.clusterCenters()]
        # A centre that occurs twice draws no one, and is placed anew below.
        centres += centres[:1] * (k - len(centres))
        moved, seen = True, set()
        while moved:
            state = tuple(x for centre in centres for x in centre)
            if state in seen:
                raise RuntimeError("the customer clusters do not settle")
            seen.add(state)
            assigned = points.withColumn("cluster", _nearest(centres, zcols))
            means = {r["cluster"]: [r[z] for z in zcols]
                     for r in assigned.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in zcols]).collect()}
            updated = [means.get(i, centres[i]) for i in range(len(centres))]
            if len(means) < k:
                apart = F.least(*_distances(updated, zcols)).alias("apart")
                farthest = points.select(apart, *zcols).orderBy(F.desc("apart"), *zcols).first()
                if farthest["apart"] > 0:
                    updated[min(set(range(k)) - set(means))] = list(farthest[1:])
            changed = points.where(_nearest(centres, zcols) != _nearest(updated, zcols))
            moved, centres = not changed.isEmpty(), updated
        result = points.withColumn("cluster", _nearest(centres, zcols).cast("int"))
        return result.select("customer_id", "cluster", "recency_days", "frequency", "monetary") \
            .checkpoint(eager=True)
    finally:
        points.unpersist()
