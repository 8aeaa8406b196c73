"""Mix sources to target weights by capped water-filling.

Every source is to give its weight's share of a total, but no more than ``max_epochs``
times what it holds. Sources above that bound are held at it and what they leave is dealt
to the others by weight, until none is above. A document is then taken once for each
whole repetition of its source, and once more if it falls into the fractional part.

The fractional part takes documents in a seeded random order until the source's words
meet its target as closely as whole documents allow. The order depends on the ids and the
seed alone, so that runs agree.

A NULL source is a source of its own. NULL texts and texts without words have size 0 and
add nothing. Rows that repeat an id stand side by side in the random order, the smaller
first. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.expressions import set_aside, word_count
from strata.llm.staging import staged

# Documents of one source are summed in this many slices of the random order; only the
# slice that holds the cut is then looked at by document.
SLICES = 4096


def water_fill(sizes: DataFrame, max_epochs: float, total: float | None = None) -> DataFrame:
    """``sizes`` (``source, weight, source_size``, one row per source) with ``target``.

    Each round is one small aggregation; only its sums reach the driver. A total above
    ``max_epochs`` times everything leaves every source at its bound.
    """
    bound = F.col("source_size") * F.lit(float(max_epochs))
    if total is None:
        total = float(sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0])
    level = 0.0
    while True:
        held = bound <= F.lit(level) * F.col("weight")
        fixed, weight = sizes.agg(
            F.coalesce(F.sum(F.when(held, bound)), F.lit(0.0)), F.coalesce(F.sum(F.when(~held, F.col("weight"))), F.lit(0.0))
        ).first()
        higher = (total - fixed) / weight if weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sizes.withColumn("target", F.least(bound, F.lit(level) * F.col("weight")))


def mix(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix
    takes the document. ``weights`` holds ``source, weight``; other sources weigh nothing.

    The new columns take the place of columns with their names. Documents without words are
    taken as often as their source allows and count nothing; repeated rows are mixed each by
    itself. An empty table gives an empty mix."""
    docs, columns = set_aside(docs.drop("size", "source_size", "target", "copies"), ["doc_id", "text", "source"])
    own = Window.partitionBy("_source").orderBy("_slice")
    order = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40))
    sized = docs.withColumns({"size": word_count(F.col("text")).cast("long"), "_order": order})
    sized = sized.withColumn("_slice", F.floor(F.col("_order") / F.lit((1 << 40) // SLICES)).cast("int"))
    # Written once: the rounds below would otherwise each read all documents.
    slices = staged(sized.groupBy(F.col("source").alias("_source"), "_slice").agg(F.sum("size").alias("held")), "source-slices")
    sums = slices.groupBy("_source").agg(F.sum("held").alias("source_size"))
    known = sums.join(weights, sums["_source"].eqNullSafe(weights["source"]), "left")
    targets = water_fill(known.select("_source", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight"), "source_size"), max_epochs)
    rates = targets.withColumn("whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    rates = rates.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    before = F.coalesce(F.sum("held").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = slices.withColumn("before", before).join(
        rates.withColumnRenamed("_source", "_rated"), F.col("_source").eqNullSafe(F.col("_rated"))).drop("_rated")
    placed = placed.select(F.col("_source").alias("_from"), F.col("_slice").alias("_part"), "before", "held",
                           "source_size", "target", "whole", "rest")
    joined = sized.join(placed, sized["source"].eqNullSafe(placed["_from"]) & (sized["_slice"] == placed["_part"]))
    cut = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") > F.col("rest"))
    # Rows of one id differ at most by size, so the order settles how many words are taken.
    inner = Window.partitionBy("_from", "_part", "_cut").orderBy("_order", "doc_id", "size")
    clear = joined.where(~cut).withColumn("_more", (F.col("before") + F.col("held") <= F.col("rest")) & (F.col("rest") > 0))
    split = joined.where(cut).withColumn("_cut", F.lit(1))
    reached = F.col("before") + F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    # The document on the cut is taken if that comes nearer to the target than leaving it.
    split = split.withColumn("_more", reached - F.col("size") / 2 <= F.col("rest")).drop("_cut")
    copies = (F.col("whole") + F.col("_more").cast("int")).cast("int")
    both = clear.unionByName(split)
    return both.select(*columns, "size", "source_size", "target", copies.alias("copies"))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Sources in code point order, NULL last, with the weights of ``cycle`` in turn.

    The one ordered list holds a row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight: Column = F.element_at(F.array(*(F.lit(w) for w in cycle)), F.pmod(place - 1, F.lit(len(cycle))).cast("int") + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def source_mix_query(spark: SparkSession, root: str) -> DataFrame:
    """How much the mix takes of every document under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix(docs, cyclic_weights(docs))
    return mixed.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
