"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keyed_join import join_unique_keys
from strata.session import work_folder


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, any type with an order); nodes
    have the same root exactly if links join them. Which member is the root is arbitrary.

    The graph is contracted step by step: every node merges into the one that a hash puts
    first among itself and its neighbours. The hash changes with each step, so on average at
    least a quarter of the nodes goes each time, long chains included. A node with very many
    links is combined within each task before it is shuffled, and joined by a key of its own.
    Loops, repeated links and nodes without a value change nothing.
    """
    spark = links.sparkSession
    folder = work_folder(spark, "groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    merges: list[DataFrame] = []
    rest = stored(links.where("a <> b").select("a", "b").distinct(), "links-0")
    while not rest.isEmpty():
        step = len(merges) + 1
        rank = F.xxhash64("b", F.lit(step))
        both = rest.union(rest.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "b")).alias("near"))
        own = F.struct(F.xxhash64("a", F.lit(step)).alias("rank"), F.col("a").alias("b"))
        merge = stored(first.select(F.col("a").alias("node"), F.least("near", own)["b"].alias("root")), f"merges-{step}")
        moved = join_unique_keys(rest, merge.toDF("a", "to_a"), "a")
        moved = join_unique_keys(moved, merge.toDF("b", "to_b"), "b").where("to_a <> to_b")
        rest = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), f"links-{step}")
        merges.append(merge)

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.toDF("root", "last")
        return join_unique_keys(earlier, onward, "root", "left").select("node", F.coalesce("last", "root").alias("root"))

    return reduce(follow, reversed(merges)) if merges else rest.toDF("node", "root")
