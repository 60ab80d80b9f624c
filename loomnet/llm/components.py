"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomnet.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: rows (id, component).

    ``links`` has two columns of ids. Rounds alternate between two steps until nothing
    changes: every id hands its larger neighbours to the smallest one it knows, then every id
    keeps only its link to the smallest. Links stay at most as many as there were, the number
    of rounds grows with the logarithm of the ids, and each round is written to the shared
    checkpoint folder, so that a lost executor costs a read.
    """
    a, b = links.columns
    state = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct()
    state = materialize(state, "links")
    before = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        state = materialize(small.filter("a <> b").distinct(), "links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = state.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
