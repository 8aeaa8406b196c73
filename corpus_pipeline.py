"""Turn raw documents into a training mix: drop poor texts, near copies and leaked test
items, blank out credentials, then weigh the sources.

Each stage takes ``(spark, docs, root)`` and works on everything the one before it kept.
All but the last return the columns of ``docs``; the last adds how often the mix takes
each document.

NULL and empty texts fail the quality rules. Of equal documents the one with the smallest
id stays. Further columns are carried along whatever their names, except ``copies``, which
the last stage replaces. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, jaccard_join, quality_rules, secret_scan, source_mix
from strata.llm.expressions import set_aside
from strata.llm.staging import staged


def good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Only documents that every quality rule passes."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """No document that holds an item of ``benchmark``."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document, with credentials blanked out and ``n_chars`` brought up to date."""
    cleaned = secret_scan.redact(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, the times it takes each."""
    packed, columns = set_aside(docs, ["doc_id", "text", "source"])
    mixed = source_mix.mix(packed, source_mix.cyclic_weights(packed))
    own = [column for name, column in zip(docs.columns, columns, strict=True) if name != "copies"]
    return mixed.where("copies > 0").select(*own, "copies")


STAGES = [
    ("quality rules", good_texts),
    ("near copies", one_of_each),
    ("test items", without_test_items),
    ("secrets", without_secrets),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` under ``root``, each written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
