"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged


def _least() -> Column:
    """The least of a node ``a`` and its neighbours ``b``."""
    return F.least(F.min("b").over(Window.partitionBy("a")), F.col("a"))


def _stored(edges: DataFrame) -> tuple[DataFrame, dict]:
    """``edges`` as written, with their count and checksum."""
    mark = Observation()
    return staged(edges.observe(
        mark, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "links"), mark.get


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a, b``, integers); the component is
    its smallest node. Loops and repeated edges change nothing.

    Alternates two steps: each node's larger neighbours move to its least neighbour, then
    its smaller ones do. A step deals the edges by node once; only a count and a checksum
    reach the driver. Components that are given as links to their smallest node stay as
    they are, so few rounds suffice to add links to known components.
    """
    current, mark = _stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while mark != seen:
        seen = mark
        both = current.union(current.select("b", "a"))
        outer = both.withColumn("m", _least()).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        inner = outer.withColumn("m", _least()).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        current, mark = _stored(inner.where("a <> b").distinct())
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
