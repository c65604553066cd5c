"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.groups import RUNS, release, stored, with_group


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with m, the least of u's neighbours; a node with many links is spread over runs."""
    rows = links.withColumn("run", F.pmod(F.xxhash64("v"), F.lit(RUNS)).cast("int"))
    return with_group(rows, ["u"], "run", [F.min("v").alias("m")], [F.min("m").alias("m")])


def components(links: DataFrame) -> DataFrame:
    """node and root, the component's least node, for every node of ``links`` (u, v) but the roots.

    Self-links and repeated links don't matter.  Each step's links are stored, so a lost executor costs
    one step; the number of steps grows with the logarithm of the longest path.
    """
    state = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    mark = None
    while True:
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))).distinct()
        small = _with_least(large)
        after = stored(small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l"))
                            .select("l.*").where("u <> v").distinct())
        release(state)
        state = after
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = now
