"""funnelcast: campaign measurement on Spark.

Reads customer, campaign, interaction and purchase tables (as Parquet or as
landed CSV lines), cleans and de-duplicates them deterministically, and
derives campaign scorecards, revenue breakdowns, rankings, funnels, quality
reports, approximate sketches, incremental and streaming maintenance of the
base tables, and exports.

Every transformation is a lazy ``DataFrame -> DataFrame`` function built from
Spark's native expressions, so Catalyst can prune, push down and plan it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
