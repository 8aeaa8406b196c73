"""Sales of the second system's products, alone and together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import is_decimal_text, money_sum, normalize_status, trim_spaces
from strata.sources import tables


def counted_sales(orders: DataFrame) -> DataFrame:
    """Complete order rows with a positive amount; product names without outer spaces."""
    return orders.dropna(subset=["order_id", "user_id", "product_name", "amount", "status"]).where(
        is_decimal_text("amount") & (F.col("amount").try_cast("double") > 0)
    ).withColumn("product_name", trim_spaces("product_name"))


def product_sales(orders: DataFrame) -> DataFrame:
    """Orders, buyers, units and revenue per product. Repeated rows count each time.

    The amount of a row is the order's whole value. Sums are exact before they become
    doubles; units are NULL for a product without any readable quantity.
    """
    rows = counted_sales(orders).select(
        "product_name", "user_id", "amount", normalize_status("status").alias("status"),
        F.when(is_decimal_text("quantity"), F.col("quantity")).alias("quantity"))

    def revenue(only: str) -> F.Column:
        return F.coalesce(money_sum(F.when(F.col("status") == only, F.col("amount"))), F.lit(0.0))

    return rows.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_distinct("user_id").alias("unique_customers"),
        money_sum("quantity").alias("total_quantity"), money_sum("amount").alias("total_revenue"),
        (money_sum("amount") / F.count(F.lit(1))).alias("avg_order_value"),
        revenue("COMPLETED").alias("completed_revenue"), revenue("CANCELLED").alias("cancelled_revenue"))


def bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products with common buyers, and how much likelier they are together than by chance.

    People who bought the same products are counted first and paired once. So the pairs made
    grow with the number of different baskets, not of people. A 64-bit hash stands for each
    product until the end, which keeps long names out of the pairs.
    """
    sales = counted_sales(orders).select("user_id", "product_name")
    bought = sales.select("user_id", F.xxhash64("product_name").alias("p")).distinct()
    baskets = bought.groupBy("user_id").agg(F.sort_array(F.collect_list("p")).alias("basket")).groupBy("basket").agg(
        F.count(F.lit(1)).alias("people"))
    first = baskets.where(F.size("basket") > 1).select("basket", "people", F.posexplode("basket").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("b"), "people").groupBy("a", "b").agg(
        F.sum("people").alias("buyers_both"))
    products = bought.groupBy("p").agg(F.count(F.lit(1)).alias("buyers")).join(
        sales.groupBy(F.xxhash64("product_name").alias("p")).agg(F.first("product_name").alias("name")), "p")
    everyone = bought.agg(F.count_distinct("user_id").alias("everyone"))
    named = pairs.join(products.toDF("a", "buyers_1", "name_1"), "a").join(products.toDF("b", "buyers_2", "name_2"), "b")
    ahead = F.col("name_1") < F.col("name_2")

    def pick(one: str, two: str) -> F.Column:
        return F.when(ahead, F.col(one)).otherwise(F.col(two))

    # One row with one number, whatever the size of the table.
    return named.crossJoin(F.broadcast(everyone)).select(
        pick("name_1", "name_2").alias("product_a"), pick("name_2", "name_1").alias("product_b"),
        pick("buyers_1", "buyers_2").alias("buyers_a"), pick("buyers_2", "buyers_1").alias("buyers_b"), "buyers_both",
        (F.col("buyers_both").cast("double") * F.col("everyone") / (F.col("buyers_1").cast("double") * F.col("buyers_2"))).alias("lift"))


# Jobs over a data root.

def product_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales per product of the second system."""
    return product_sales(tables.user_orders(spark, root))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Products of the second system that the same people buy."""
    return bought_together(tables.user_orders(spark, root))
