"""Seeds: static reference CSV files loaded into the bronze layer as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.operators.sinks import materialize_table, publish_view


def load_seed(
    spark: SparkSession, csv_path: str, schema: StructType, table_root: str, name: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read a seed CSV with a declared schema, rebuild its table and publish it by name.

    The file is read with its header and doubled-quote escaping; empty fields are NULL.
    Rerunning replaces the table with the file's current content.
    """
    rows = (
        spark.read.schema(schema).option("header", True).option("escape", '"').option("encoding", encoding)
        .option("multiLine", True).csv(csv_path)
    )
    return publish_view(materialize_table(rows, table_root), name)
